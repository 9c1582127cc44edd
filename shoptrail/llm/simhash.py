"""Group near-duplicate documents using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated, then bucketed so that any two within the Hamming radius share a
bucket (Manku, Jain and Das Sarma, 2007). Each bucket is split into shards of bounded size. Every
shard builds a BK-tree, which is replicated to the other shards of its bucket. Replication goes
through the shuffle, so no single process ever holds all fingerprints, and a bucket that would have
many shards is first split into smaller buckets in the same way. The search is exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from xxhash import xxh64_intdigest

from shoptrail.llm.corpus import (
    broadcast_if_small,
    doc_id,
    filter_by_doc_keys,
    salted_left_join,
    text_key,
    sanitize_text,
)
from shoptrail.llm.expressions import total
from shoptrail.llm.kernels.bk_trees import (
    BKForest,
    build_bk_trees,
    compute_spanning_edges,
)
from shoptrail.llm.kernels.words import (
    to_list_array,
    as_runs,
    concat_ranges,
    run_ids,
    run_starts,
    utf8_bytes,
    split_word_lists,
)
from shoptrail.llm.workers import Columns, map_batches, map_partitions
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import lookup_join, union_all
from shoptrail.runtime import materialize

_SEED = 42
_VOTE_BATCH_SIZE = 2**15
# Bucket keys are lengthened until unrelated fingerprints give at most this expected bucket size.
_USUAL_BUCKET = 256
_MAX_SHARDS = 8
# Probes are batched so that each batch visits about this many nodes in the worst case.
_VISIT_BATCH_SIZE = 2**19


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, `text_key` and the 64-bit SimHash `fingerprint` for each row.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, counting duplicates,
    after ASCII lowercasing. Text shorter than a shingle is one shingle; null or blank text gives 0.
    """

    def fingerprint_batch(ids: pa.Array, keys: pa.Array, texts: pa.Array) -> Columns:
        return ids, keys, _majority_bits(*_hash_shingles(texts, shingle_words))

    schema = "doc_id long, text_key long, fingerprint long"
    return map_batches(
        docs.select(doc_id(), text_key(), sanitize_text()), fingerprint_batch, schema
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    word_lists = split_word_lists(pc.ascii_lower(texts))
    n_words = word_lists.value_lengths().fill_null(0).to_numpy()
    content, offsets = utf8_bytes(
        pc.binary_join_element_wise(word_lists.flatten(), "", " ")
    )
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    start_indices = concat_ranges(run_starts(n_words), counts)
    starts = offsets[start_indices]
    ends = offsets[start_indices + np.repeat(widths, counts)] - 1
    hashes = (
        xxh64_intdigest(content[a:b], _SEED) for a, b in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, np.uint64, len(starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    votes = np.zeros((len(counts), 64), np.int64)
    for doc_hashes, doc_votes in zip(np.split(hashes, np.cumsum(counts)), votes):
        for start in range(0, len(doc_hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                doc_hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            doc_votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > counts[:, None]).view(np.int64)


def build_hamming_edges(
    distinct_fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (`source`, `target`) that connect all fingerprints within `max_distance`.

    Each task reduces its matches to a spanning forest to avoid emitting all pairs of a dense group.
    """
    shards = (
        _assign_buckets(distinct_fingerprints, max_distance, shard_size)
        .groupBy(
            "bucket",
            "shards",
            expr("int(pmod(xxhash64(fingerprint), shards)) AS shard"),
        )
        .agg(expr("sort_array(collect_list(fingerprint)) AS nodes"))
        .filter("size(nodes) > 1 OR shards > 1")
    )
    schema = "bucket long, shards int, shard int, nodes array<long>, parents array<int>"
    trees = materialize(map_batches(shards, _build_shard_trees, schema))

    searches = trees.selectExpr("nodes", "parents", "nodes AS probes")
    if not (sharded := trees.filter("shards > 1")).isEmpty():
        searches = searches.union(_pair_across_shards(sharded))
    search = partial(_search_trees, radius=max_distance)
    return map_partitions(searches, search, "source long, target long")


def _assign_buckets(
    distinct_fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return one row per `fingerprint` and `bucket`, with the bucket's number of `shards`.

    The bits that vary within an oversized bucket are partitioned into radius + 1 blocks. Two members
    within the radius match on at least one block, so the bucket is split by block and value.
    """
    masks = ", ".join(
        f"{mask}L" for mask in _bucket_masks(distinct_fingerprints.count(), radius)
    )
    pending = distinct_fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", f"array({masks}) AS masks"
    )
    varying_bits = "bit_or(fingerprint) ^ bit_and(fingerprint)"
    bits = "filter(transform(sequence(0, 63), k -> varying & shiftleft(1L, k)), bit -> bit != 0)"
    block_mask = total(f"filter({bits}, (bit, n) -> n % {radius + 1} = block)", "0L")
    block_masks = f"transform(sequence(0, {radius}), block -> {block_mask})"
    # Blocks of fewer than three bits would replicate rows faster than they shrink the buckets.
    should_split = (
        f"shards > {_MAX_SHARDS} AND bit_count(varying) >= {3 * (radius + 1)}"
    )
    assignments = []
    while True:
        members = pending.selectExpr("*", "explode(masks) AS mask").selectExpr(
            "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
        )
        large_buckets = materialize(
            members.groupBy("bucket")
            .agg(expr(f"int(ceil(count(*) / {shard_size:d}))"), expr(varying_bits))
            .toDF("bucket", "shards", "varying")
            .filter("shards > 1")
            .selectExpr(
                "bucket", "shards", f"if({should_split}, {block_masks}, NULL) AS masks"
            )
        )
        members = members.join(
            broadcast_if_small(large_buckets), "bucket", "left"
        ).fillna({"shards": 1})
        assignments.append(members.filter("masks IS NULL").drop("masks"))
        if large_buckets.filter("masks IS NOT NULL").isEmpty():
            return union_all(assignments)
        pending = materialize(members.filter("masks IS NOT NULL"))


def _bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one.

    The bits are split into radius + k blocks, at least k of which must match. Larger inputs use a
    larger k, and therefore longer keys; the matches found are the same.
    """
    for k in (1, 2, 3):
        if n_fingerprints <= _USUAL_BUCKET * 2 ** (64 * k / (radius + k)):
            break
    n_blocks = radius + k
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, k)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(
    bucket: pa.Array, shards: pa.Array, shard: pa.Array, nodes: pa.Array
) -> Columns:
    values, sizes = as_runs(nodes)
    return (
        bucket,
        shards,
        shard,
        nodes,
        to_list_array(build_bk_trees(values, sizes).astype(np.int32), sizes),
    )


def _pair_across_shards(trees: DataFrame) -> DataFrame:
    """Join each tree to the probes of every later shard in its bucket, one join key per pair."""
    replicated_trees = trees.filter("shard < shards - 1").selectExpr(
        "bucket",
        "shard",
        "explode(sequence(shard + 1, shards - 1)) AS later",
        "nodes",
        "parents",
    )
    probes = trees.filter("shard > 0").selectExpr(
        "bucket",
        "shard AS later",
        "explode(sequence(0, shard - 1)) AS shard",
        "nodes AS probes",
    )
    joined = replicated_trees.join(
        probes.hint("shuffle_hash"), ["bucket", "shard", "later"]
    )
    return joined.select("nodes", "parents", "probes")


def _search_trees(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Columns]:
    for batch in batches:
        (nodes, sizes), (parents, _), (probes, n_probes) = map(as_runs, batch.columns)
        forest, tree_ids = BKForest(nodes, parents, sizes), run_ids(n_probes)
        split_indices = (
            np.flatnonzero(np.diff(np.cumsum(sizes[tree_ids]) // _VISIT_BATCH_SIZE)) + 1
        )
        groups = zip(np.split(probes, split_indices), np.split(tree_ids, split_indices))
        edges = [
            compute_spanning_edges(forest.search(*group, radius)) for group in groups
        ]
        yield compute_spanning_edges(np.concatenate(edges)).T


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 4_096,
) -> DataFrame:
    """Return `doc_id`, `text_key`, `fingerprint`, `component_id` and `is_first` for each row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest id in the connected component, or null if all its ids are null. `is_first` flags
    the row with that id, breaking ties by smallest `text_key`, along with its exact duplicates.
    Null and blank texts form one group. Texts are not truncated, and other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, text_key)) AS head"),
            expr("count(*) AS copies"),
        )
    )
    components = connected_components(
        build_hamming_edges(distinct_fingerprints, max_distance, shard_size)
    )
    members = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "coalesce(component, fingerprint) AS component", "head"
        )
    )
    representatives = members.groupBy("component").agg(F.min("head").alias("head"))
    representative_lookup = lookup_join(
        members.drop("head"), representatives, "component"
    )
    return salted_left_join(
        fingerprints, representative_lookup, "fingerprint", col("doc_id")
    ).selectExpr(
        "doc_id",
        "text_key",
        "fingerprint",
        "nvl2(head, head.doc_id, doc_id) AS component_id",
        "head IS NULL OR (head.doc_id <=> doc_id AND head.text_key = text_key) AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first row of each group exactly once, even if it is duplicated, with all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys = materialize(
        groups.groupBy("doc_id", "text_key", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    unique_docs = filter_by_doc_keys(docs, duplicate_keys, keep=False)
    repeated_first_keys = duplicate_keys.filter("is_first")
    if repeated_first_keys.isEmpty():
        return unique_docs
    deduplicated = (
        filter_by_doc_keys(docs, repeated_first_keys, keep=True)
        .select(doc_id(), text_key(), struct("*").alias("row"))
        .groupBy("doc_id", "text_key")
        .agg(expr("min_by(row, xxhash64(string(row))) AS row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))
