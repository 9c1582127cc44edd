"""Detect benchmark items in documents, even fragmented or reordered, by greedy string tiling.

Tokens are lowercase alphanumeric runs, compared by 64-bit hash. A seed is a window of `min_match`
tokens. A single pass over the texts checks each seed against a bounded-size bitset of benchmark
seeds and keeps only the spans covered by possible matches; no tile can occur elsewhere. Those seeds
are joined to the benchmark seeds, and document-item pairs with enough overlap are tiled.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from shoptrail.llm.corpus import doc_id, filter_by_doc_keys, text_key, sanitize_text
from shoptrail.llm.kernels.tiling import Tile, find_greedy_tiles
from shoptrail.llm.kernels.words import (
    to_list_array,
    split_normalized_words,
    concat_ranges,
    run_starts,
    window_hashes,
)
from shoptrail.llm.workers import Columns, map_batches
from shoptrail.operators.joins import lookup_join
from shoptrail.runtime import materialize

# The bitset is capped at 32 MB. A larger benchmark only sends more false positives to the join.
_BITS_PER_SEED, _MAX_ADDRESS_BITS = 4_096, 28
# A seed found in more items than this is boilerplate, such as the wording of a question template.
_COMMON_SEED_THRESHOLD = 16
# Sentinel that separates the spans of a document and matches no token.
_GAP_TOKEN = 0
_TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `text_key`, `contaminated` and `matches` for each row of `docs`.

    `matches` lists every `benchmark` item (`item_id`, `text`) whose coverage by tiles of at least
    `min_match` tokens reaches the fraction `min_coverage`. Each match has `item_id`, `coverage` and
    `tiles`, in token offsets. Texts are not truncated. Null text is treated as empty, and items
    shorter than `min_match` tokens never match. Items are deduplicated; duplicate documents and
    null IDs each get their own output row. Other columns are ignored.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = _index_benchmark_items(benchmark, min_match)
    excerpts = _extract_excerpts(docs, _build_seed_bitset(items), min_match)
    pairs = _find_candidate_pairs(excerpts, items, min_match, min_coverage).join(
        excerpts.filter("size(seeds) > 0").select("row", "excerpt", "places"), "row"
    )
    pairs = lookup_join(pairs, items.drop("seeds"), "item")
    matches = (
        map_batches(
            pairs.select("row", "item_id", "tokens", "excerpt", "places"),
            partial(_tile_pairs, min_match=min_match),
            f"row long, item_id long, coverage double, tiles {_TILES_SCHEMA}",
        )
        .filter(col("coverage") >= min_coverage)
        .groupBy("row")
        .agg(
            expr(
                "sort_array(collect_list(struct(item_id, coverage, tiles))) AS matches"
            )
        )
    )
    return excerpts.join(matches, "row", "left").selectExpr(
        "doc_id",
        "text_key",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    results = find_contamination(docs, benchmark, min_match, min_coverage)
    return filter_by_doc_keys(
        docs, materialize(results.filter("contaminated").drop("matches")), keep=False
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the token count of each text."""
    words = split_normalized_words(texts, digits=True)
    vocab = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    return hashes.view(np.int64)[words.codes], words.counts


def _index_benchmark_items(benchmark: DataFrame, seed_len: int) -> DataFrame:
    """Return the distinct items with a surrogate key `item` and ordered `tokens` and `seeds`."""

    def tokenize(ids: pa.Array, texts: pa.Array) -> Columns:
        tokens, counts = _hash_tokens(texts)
        n_seeds = np.maximum(counts - seed_len + 1, 0)
        seeds = window_hashes(tokens, seed_len)[
            concat_ranges(run_starts(counts), n_seeds)
        ]
        return ids, to_list_array(tokens, counts), to_list_array(seeds, n_seeds)

    texts = benchmark.select(col("item_id").cast("long"), sanitize_text()).distinct()
    items = map_batches(
        texts, tokenize, "item_id long, tokens array<long>, seeds array<long>"
    )
    return materialize(items.withColumn("item", monotonically_increasing_id()))


def _build_seed_bitset(items: DataFrame) -> np.ndarray:
    """Build a bitset, stored as 64-bit words, indexed by the leading bits of each seed."""
    seeds = items.selectExpr("explode(seeds) AS seed")
    address_bits = min(
        ((seeds.count() + 1) * _BITS_PER_SEED).bit_length(), _MAX_ADDRESS_BITS
    )
    nonzero_words = (
        seeds.selectExpr(f"shiftrightunsigned(seed, {64 - address_bits}) AS address")
        .groupBy(expr("address div 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(address % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(2**address_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _extract_excerpts(
    docs: DataFrame, seed_bitset: np.ndarray, seed_len: int
) -> DataFrame:
    """Extract each document's candidate `seeds` and their tokens, with a surrogate key `row`."""
    broadcast_bitset = docs.sparkSession.sparkContext.broadcast(seed_bitset)
    shift = np.uint64(64 - (64 * len(seed_bitset) - 1).bit_length())

    def extract_batch(ids: pa.Array, keys: pa.Array, texts: pa.Array) -> Columns:
        tokens, counts = _hash_tokens(texts)
        seeds = window_hashes(tokens, seed_len)
        ends = np.cumsum(counts)
        addresses = (seeds.view(np.uint64) >> shift).view(np.int64)
        hits = np.flatnonzero(
            broadcast_bitset.value[addresses >> 6] >> (addresses & 63) & 1
        )
        hits = hits[hits + seed_len <= ends[np.searchsorted(ends, hits, "right")]]
        covered = np.unique(hits[:, None] + np.arange(seed_len))
        selected = np.union1d(
            covered, (hits + seed_len)[~np.isin(hits + seed_len, ends)]
        )
        n_hits, n_selected = (
            np.diff(np.searchsorted(idx, ends), prepend=0) for idx in (hits, selected)
        )
        return (
            ids,
            keys,
            to_list_array(seeds[hits], n_hits),
            to_list_array(
                np.where(np.isin(selected, covered), tokens[selected], _GAP_TOKEN),
                n_selected,
            ),
            to_list_array(selected - np.repeat(ends - counts, n_selected), n_selected),
        )

    schema = """doc_id long, text_key long, seeds array<long>, excerpt array<long>,
        places array<long>"""
    excerpts = map_batches(
        docs.select(doc_id(), text_key(), sanitize_text()), extract_batch, schema
    )
    return materialize(excerpts.withColumn("row", monotonically_increasing_id()))


def _find_candidate_pairs(
    excerpts: DataFrame, items: DataFrame, seed_len: int, min_coverage: float
) -> DataFrame:
    """Return the (`row`, `item`) pairs whose shared seeds could cover `min_coverage` of the item.

    Common seeds would cause a many-to-many join explosion. Unless they can reach `min_coverage` of
    an item on their own, they are excluded from the join and assumed to match every document.
    """
    seeds = items.selectExpr(
        "item", "size(tokens) AS length", "posexplode(seeds) AS (place, seed)"
    )
    common_flags = seeds.groupBy("seed").agg(
        expr(f"count(DISTINCT item) > {_COMMON_SEED_THRESHOLD} AS stock")
    )
    common_positions = (
        f"collect_list(if(stock, sequence(place, place + {seed_len - 1:d}), NULL))"
    )
    seed_index = materialize(
        lookup_join(seeds, common_flags, "seed")
        .groupBy("item", "length")
        .agg(
            expr(f"size(array_distinct(flatten({common_positions}))) AS credit"),
            expr("collect_list(struct(seed, stock)) AS seeds"),
        )
        .selectExpr("item", "length", "credit", "inline(seeds)")
        .filter(~col("stock") | (expr("credit / length") >= min_coverage))
    )
    doc_seeds = excerpts.selectExpr("row", "explode(array_distinct(seeds)) AS seed")
    return (
        lookup_join(doc_seeds, seed_index, "seed")
        .groupBy("row", "item", "length", "credit")
        .count()
        .filter(expr(f"(credit + {seed_len:d} * count) / length") >= min_coverage)
        .select("row", "item")
    )


def _tile_pairs(
    rows: pa.Array, item_ids: pa.Array, *lists: pa.ListArray, min_match: int
) -> Columns:
    """Compute each pair's coverage and tiles, caching results for duplicates within the batch."""

    @cache
    def find_tiles(*token_buffers: bytes) -> list[Tile]:
        return find_greedy_tiles(
            *(np.frombuffer(buf, np.int64) for buf in token_buffers), min_match
        )

    coverages, tilings = [], []
    for item, excerpt, positions in zip(*map(_iter_numpy_arrays, lists)):
        tiles = find_tiles(item.tobytes(), excerpt.tobytes())
        coverages.append(sum(tile.length for tile in tiles) / len(item))
        tilings.append(
            [(i, int(positions[j]), length) for i, j, length in sorted(tiles)]
        )
    return rows, item_ids, coverages, tilings


def _iter_numpy_arrays(lists: pa.ListArray) -> Iterator[np.ndarray]:
    return (entry.values.to_numpy() for entry in lists)
