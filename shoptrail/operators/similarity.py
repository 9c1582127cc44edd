"""Exact Jaccard similarity self-join of members, each represented by its set of groups."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.overlaps import (
    PAIR_COLUMNS,
    PairFilter,
    overlapping_pairs,
    shared_groups,
    with_group_counts,
)
from shoptrail.runtime import materialize

_TWINS_PER_SHARD = 256
_BITMAP_WORDS = 4


def similar_members(
    memberships: DataFrame, min_similarity: float, min_groups: int
) -> DataFrame:
    """Return all member pairs with a Jaccard similarity of at least `min_similarity`.

    `memberships` has `member` and `group_key` columns. Members in fewer than `min_groups` groups
    are ignored. Identical sets are deduplicated to one representative for comparison, then
    expanded in the result. The output has `member_a`, `member_b`, `shared` and `similarity`
    columns, with `member_a < member_b`.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    memberships = materialize(memberships.distinct())
    representative_lookup = materialize(_group_identical_sets(memberships, min_groups))
    set_sizes = representative_lookup.filter("member = leader").select(
        "member", "groups"
    )
    representative_pairs = _find_similar_pairs(
        memberships, set_sizes, min_similarity, min_groups
    )
    self_pairs = representative_lookup.filter(
        "member = leader AND twins > 1"
    ).selectExpr(
        "member AS member_a",
        "member AS member_b",
        "groups AS shared",
        "1D AS similarity",
    )
    pairs = representative_pairs.union(self_pairs).selectExpr(
        "*", "member_a = member_b AS same"
    )
    for member_col in PAIR_COLUMNS:
        pairs = _expand_representatives(pairs, representative_lookup, member_col)
    return pairs.filter("NOT same OR member_a < member_b").selectExpr(
        "least(member_a, member_b) AS member_a",
        "greatest(member_a, member_b) AS member_b",
        "shared",
        "similarity",
    )


def _group_identical_sets(memberships: DataFrame, min_groups: int) -> DataFrame:
    """Map each member to a representative (`leader`), the smallest member with an identical set.

    `twins` counts the members with that set. Sets are identified by a 128-bit fingerprint, which
    avoids collecting or sorting their elements.
    """
    hash_exprs = ", ".join(f"bit_xor(xxhash64({seed}, group_key))" for seed in (1, 2))
    fingerprints = (
        memberships.groupBy("member")
        .agg(count("*").alias("groups"), expr(f"struct({hash_exprs}) AS fingerprint"))
        .filter(col("groups") >= min_groups)
    )
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("member").alias("leader"), count("*").alias("twins")
    )
    return lookup_join(fingerprints, representatives, "fingerprint").drop("fingerprint")


def _expand_representatives(
    pairs: DataFrame, lookup: DataFrame, member_col: str
) -> DataFrame:
    """Expand each representative in `member_col` to its members, salting the join to limit skew."""
    sharded = lookup.withColumn("shards", expr(f"ceil(twins / {_TWINS_PER_SHARD})"))
    shards = sharded.filter("member = leader").selectExpr(
        f"leader AS {member_col}", "explode(sequence(0, shards - 1)) AS shard"
    )
    members = sharded.selectExpr(
        f"leader AS {member_col}", "pmod(hash(member), shards) AS shard", "member"
    )
    expanded = lookup_join(pairs, shards, member_col).join(
        members, [member_col, "shard"]
    )
    return expanded.drop(member_col, "shard").withColumnRenamed("member", member_col)


def _find_similar_pairs(
    memberships: DataFrame, set_sizes: DataFrame, min_similarity: float, min_groups: int
) -> DataFrame:
    """Find similar pairs among the members in `set_sizes` using prefix filtering.

    Two similar sets must overlap in their least frequent groups, so only those prefixes are
    joined. This prunes the largest groups, which would pair nearly all members, without false
    negatives. The remaining candidates are then verified against their full sets.
    """
    # Sets of sizes m and n that reach similarity t share at least (m + n) * t / (1 + t) groups.
    numer, denom = Fraction(str(min_similarity)).as_integer_ratio()
    min_other_size = f"greatest({min_groups:d}, ceil({min_similarity} * groups))"
    min_overlap = f"ceil((groups + {min_other_size}) * {numer} / {numer + denom})"
    prefix_overlap = max(1, min(3, math.ceil(2 * min_groups * numer / (numer + denom))))
    prefix_groups = _rarest_groups(
        lookup_join(memberships, set_sizes, "member"),
        expr(f"groups - {min_overlap} + {prefix_overlap}"),
    )
    prefixes = prefix_groups.selectExpr(
        "member", "group_key", "1 AS weight", "groups AS set_size"
    )
    bitmap_filter = _build_bitmap_filter(memberships, min_similarity)
    prefix_matches = overlapping_pairs(
        prefixes, prefix_overlap, min_size_ratio=min_similarity, screen=bitmap_filter
    )
    candidates = with_group_counts(
        prefix_matches.select(*PAIR_COLUMNS), set_sizes
    ).filter(
        f"least(groups_a, groups_b) >= {min_similarity} * greatest(groups_a, groups_b)"
    )
    return (
        shared_groups(candidates, memberships)
        .groupBy(*PAIR_COLUMNS, "groups_a", "groups_b")
        .agg(count("*").alias("shared"))
        .selectExpr(
            *PAIR_COLUMNS,
            "shared",
            "shared / (groups_a + groups_b - shared) AS similarity",
        )
        .filter(col("similarity") >= min_similarity)
    )


def _build_bitmap_filter(memberships: DataFrame, min_similarity: float) -> PairFilter:
    """Build a bitmap filter that prunes dissimilar pairs without false negatives.

    Each group flips one bit of its members' bitmaps. Shared groups cancel out under XOR, so the
    Hamming distance is a lower bound on the size of the symmetric difference. Sets of sizes m and
    n that reach similarity t differ in at most (m + n) * (1 - t) / (1 + t) groups.
    """
    bit_index = f"int(pmod(xxhash64(group_key), {64 * _BITMAP_WORDS}))"
    word_exprs = ", ".join(
        f"bit_xor(if({bit_index} div 64 = {n}, shiftleft(1L, {bit_index} % 64), 0L)) AS word_{n}"
        for n in range(_BITMAP_WORDS)
    )
    bitmaps = memberships.groupBy("member").agg(
        expr(f"struct(count(*) AS groups, {word_exprs}) AS traits")
    )
    hamming_distance = " + ".join(
        f"bit_count(traits_a.word_{n} ^ traits_b.word_{n})"
        for n in range(_BITMAP_WORDS)
    )
    diff_lower_bound = (
        f"greatest({hamming_distance}, abs(traits_a.groups - traits_b.groups))"
    )
    max_diff_ratio = (1 - min_similarity) / (1 + min_similarity)
    max_diff = f"ceil((traits_a.groups + traits_b.groups) * {float(max_diff_ratio)}D)"
    return PairFilter(materialize(bitmaps), f"{diff_lower_bound} <= {max_diff}")


def _rarest_groups(memberships: DataFrame, prefix_length: Column) -> DataFrame:
    """Return each member's `prefix_length` least frequent groups, including ties.

    The window runs over distinct group frequencies, so partitions stay small even for a member of
    every group. A small hash breaks most ties between equally frequent groups.
    """
    frequencies = memberships.groupBy("group_key").agg(
        expr("count(*) * 64 + pmod(hash(group_key), 64) AS popularity")
    )
    with_frequency = materialize(lookup_join(memberships, frequencies, "group_key"))
    preceding_count = expr(
        "sum(count) OVER (PARTITION BY member ORDER BY popularity) - count"
    )
    cutoffs = (
        with_frequency.groupBy("member", "groups", "popularity")
        .count()
        .withColumn("rarer", preceding_count)
        .filter(col("rarer") < prefix_length)
        .groupBy("member")
        .agg(F.max("popularity").alias("most_popular"))
    )
    return lookup_join(with_frequency, cutoffs, "member").filter(
        "popularity <= most_popular"
    )
