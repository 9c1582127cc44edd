"""Find members that co-occur in several groups, without enumerating all pairs in large groups."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, expr, lit

from shoptrail.operators.joins import lookup_join, union_all
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.runtime import materialize

PAIR_COLUMNS = ["member_a", "member_b"]

_MEMBERS_PER_TILE = 256
_MAX_GROUP_LIST_LENGTH = 1024


class PairFilter(NamedTuple):
    """A cheap predicate that prunes pairs before they are counted.

    `members` has one row per `member`, with its `traits`. `condition` is a symmetric SQL predicate
    over a pair's `traits_a` and `traits_b`.
    """

    members: DataFrame
    condition: str


def overlapping_pairs(
    memberships: DataFrame,
    min_shared: int,
    small: int = 32,
    min_size_ratio: float = 0.0,
    screen: PairFilter | None = None,
) -> DataFrame:
    """Return the exact set of pairs `member_a < member_b` sharing at least `min_shared` groups.

    `memberships` has distinct `member` and `group_key` pairs with the group's `weight`. A pair's
    `weight` in the result is the sum over its shared groups.

    Co-occurrences in groups of at most `small` members are counted directly, at a bounded cost per
    row. Large groups are only probed for candidate pairs: those that co-occur in a small group,
    and those that could reach `min_shared` in large groups alone. `small` only shifts work between
    the two strategies and never changes the result.

    With `min_size_ratio`, `memberships` must also have each member's `set_size`, and large groups
    are not searched for pairs whose ratio of smaller to larger size is below it. With `screen`,
    only pairs that pass the filter are counted and returned.
    """
    overlaps, large_memberships = _split_by_group_size(
        memberships, min_shared, small, screen
    )
    if not large_memberships.isEmpty():
        group_counts, eligible_memberships = _filter_large_group_members(
            large_memberships, min_shared
        )
        candidates = _large_group_candidates(
            eligible_memberships, min_shared, min_size_ratio
        )
        if screen:
            candidates = _apply_pair_filter(candidates.distinct(), screen)
        overlaps = _add_large_group_overlaps(
            overlaps, candidates, large_memberships, group_counts, min_shared
        )
    return overlaps.filter(f"shared >= {min_shared}").select(*PAIR_COLUMNS, "weight")


def overlap_graph(
    memberships: DataFrame, min_shared: int, small: int = 32
) -> DataFrame:
    """Build a graph in which two members are at distance 2 iff they are in `overlapping_pairs`.

    Returns edges with `source`, `target` and `length`. Members must be non-negative longs. Members
    sharing a combination of `min_shared` large groups form a clique, so each gets one edge of
    length 1 to a hub for that combination, which has a negative node ID. A member with more such
    combinations than co-members is paired directly with those co-members instead.
    """
    overlaps, large_memberships = _split_by_group_size(memberships, min_shared, small)
    hub_edges = []
    if not large_memberships.isEmpty():
        group_counts, eligible_memberships = _filter_large_group_members(
            large_memberships, min_shared
        )
        capped_memberships = _cap_duplicate_groups(eligible_memberships, min_shared)
        combination_count_sql = " * ".join(
            f"(count(*) - {n}D) / {n + 1}" for n in range(min_shared)
        )
        strategies = capped_memberships.groupBy("member").agg(
            expr(
                f"{combination_count_sql} > sum(size) OR count(*) > {_MAX_GROUP_LIST_LENGTH} AS seeks"
            )
        )
        capped_memberships = materialize(
            lookup_join(capped_memberships, strategies, "member")
        )
        overlaps = _add_large_group_overlaps(
            overlaps,
            _pair_members_by_key(capped_memberships, ["group_key"]),
            large_memberships,
            group_counts,
            min_shared,
        )
        hub_edges = [
            _build_hub_edges(capped_memberships.filter("NOT seeks"), min_shared)
        ]
    pairs = overlaps.filter(f"shared >= {min_shared}")
    direct_edges = pairs.selectExpr(
        "member_a AS source", "member_b AS target", "2 AS length"
    )
    return union_all([direct_edges, *hub_edges])


def shared_groups(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per pair and shared group, with the other membership columns.

    `pairs` must have `groups_a` and `groups_b`, each member's group count. Only the member with
    fewer groups is expanded, so pairing with a member of every group adds no cost.
    """
    oriented_pairs = pairs.selectExpr(
        "*",
        "if(groups_a <= groups_b, member_a, member_b) AS member",
        "if(groups_a <= groups_b, member_b, member_a) AS other",
    )
    probes = lookup_join(memberships, oriented_pairs, "member")
    other_memberships = memberships.selectExpr("member AS other", "group_key")
    return probes.join(other_memberships, ["other", "group_key"], "left_semi").drop(
        "member", "other"
    )


def with_group_counts(pairs: DataFrame, group_counts: DataFrame) -> DataFrame:
    """Add `groups_a` and `groups_b` from a table of `member` and `groups`, defaulting to 0."""
    for side in "ab":
        side_counts = group_counts.selectExpr(
            f"member AS member_{side}", f"groups AS groups_{side}"
        )
        pairs = lookup_join(pairs, side_counts, f"member_{side}", "left")
    return pairs.fillna(0, ["groups_a", "groups_b"])


def _split_by_group_size(
    memberships: DataFrame,
    min_shared: int,
    small: int,
    screen: PairFilter | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the aggregated co-occurrences in small groups and the memberships of large groups."""
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    set_size_sql = "set_size" if "set_size" in memberships.columns else "1 AS set_size"
    memberships = materialize(
        memberships.selectExpr("member", "group_key", "weight", set_size_sql)
    )
    group_sizes = (
        memberships.groupBy("group_key")
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    with_sizes = materialize(lookup_join(memberships, group_sizes, "group_key"))
    pairs = _small_group_cooccurrences(with_sizes.filter(f"size <= {small}"), screen)
    return _aggregate_cooccurrences(
        pairs.withColumn("shared", lit(1))
    ), with_sizes.filter(f"size > {small}")


def _small_group_cooccurrences(
    memberships: DataFrame, screen: PairFilter | None
) -> DataFrame:
    """Generate all member pairs in each small group, applying `screen` in the same task."""
    keys = ["group_key", "weight"]
    if not screen:
        return _combinations(memberships, keys, "member", PAIR_COLUMNS)
    with_traits = lookup_join(memberships, screen.members, "member").selectExpr(
        *keys, "struct(member, traits) AS entry"
    )
    return (
        _combinations(with_traits, keys, "entry", ["a", "b"])
        .select(*keys, "a.*", "b.*")
        .toDF(*keys, "member_a", "traits_a", "member_b", "traits_b")
        .filter(screen.condition)
        .select(*keys, *PAIR_COLUMNS)
    )


def _apply_pair_filter(pairs: DataFrame, screen: PairFilter) -> DataFrame:
    for side in "ab":
        side_traits = screen.members.selectExpr(
            f"member AS member_{side}", f"traits AS traits_{side}"
        )
        pairs = lookup_join(pairs, side_traits, f"member_{side}")
    return pairs.filter(screen.condition).select(*PAIR_COLUMNS)


def _combinations(
    df: DataFrame, keys: list[str], item_col: str, output_cols: list[str]
) -> DataFrame:
    """Generate each key's item combinations, in ascending order across `output_cols`.

    Items are collected into an array, so each key must have few of them.
    """
    item_lists = df.groupBy(*keys).agg(
        expr(f"sort_array(collect_list({item_col})) AS items")
    )
    for num_selected, output_col in enumerate(output_cols, 1):
        item_lists = item_lists.selectExpr(
            "*", f"posexplode(items) AS (place, {output_col})"
        ).selectExpr(
            *keys,
            *output_cols[:num_selected],
            "slice(items, place + 2, size(items)) AS items",
        )
    return item_lists.drop("items")


def _aggregate_cooccurrences(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy(*PAIR_COLUMNS).agg(
        F.sum("shared").alias("shared"), F.sum("weight").alias("weight")
    )


def _filter_large_group_members(
    large_memberships: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return large-group counts per member, and memberships of those in at least `min_shared`."""
    group_counts = materialize(
        large_memberships.groupBy("member").agg(
            expr("count(*) AS groups"),
            expr(f"count(*) <= least(min(size), {_MAX_GROUP_LIST_LENGTH}) AS in_few"),
        )
    )
    return group_counts, lookup_join(
        large_memberships, group_counts.filter(f"groups >= {min_shared}"), "member"
    )


def _cap_duplicate_groups(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Keep at most `min_shared` groups with identical members; more cannot qualify a new pair."""
    hashes_sql = ", ".join(f"bit_xor(xxhash64({seed}, member))" for seed in (1, 2))
    fingerprints = memberships.groupBy("group_key").agg(
        count("*").alias("size"), expr(f"struct({hashes_sql}) AS fingerprint")
    )
    retained_groups = top_k_per_group(
        fingerprints.filter("size > 1"), ["fingerprint"], ["group_key"], min_shared
    )
    members = memberships.select("member", "set_size", "group_key")
    return materialize(
        lookup_join(members, retained_groups.select("group_key", "size"), "group_key")
    )


def _build_hub_edges(memberships: DataFrame, min_shared: int) -> DataFrame:
    key_cols = [f"key_{n}" for n in range(min_shared)]
    combinations = _combinations(memberships, ["member"], "group_key", key_cols)
    shared_combinations = combinations.groupBy(*key_cols).count().filter("count > 1")
    hubs = materialize(
        shared_combinations.selectExpr(
            *key_cols, "-1 - monotonically_increasing_id() AS target"
        )
    )
    joined = lookup_join(combinations.hint("merge"), hubs, key_cols)
    return joined.selectExpr("member AS source", "target", "1 AS length")


def _add_large_group_overlaps(
    small_overlaps: DataFrame,
    candidates: DataFrame,
    large_memberships: DataFrame,
    group_counts: DataFrame,
    min_shared: int,
) -> DataFrame:
    zero_count_pairs = candidates.selectExpr(
        *PAIR_COLUMNS, "0L AS shared", "0L AS weight"
    )
    eligible_pairs = materialize(
        with_group_counts(
            _aggregate_cooccurrences(small_overlaps.unionByName(zero_count_pairs)),
            group_counts,
        ).filter(f"shared + least(groups_a, groups_b) >= {min_shared}")
    )
    large_cooccurrences = shared_groups(
        eligible_pairs.drop("shared", "weight"), large_memberships
    )
    return _aggregate_cooccurrences(
        eligible_pairs.select(*PAIR_COLUMNS, "shared", "weight").unionByName(
            large_cooccurrences.selectExpr(*PAIR_COLUMNS, "1L AS shared", "weight")
        )
    )


def _large_group_candidates(
    memberships: DataFrame, min_shared: int, min_size_ratio: float
) -> DataFrame:
    """Return a superset of the pairs that share `min_shared` large groups.

    Uses prefix filtering: the smallest group such a pair shares is not among either member's
    `min_shared - 1` largest, so those need not be used to find it. A member whose group count is
    small relative to its group sizes is joined only on two groups at once, which narrows a large
    group to members that also co-occur elsewhere. The other members would have more such
    combinations than co-members, so they are joined on a single group.
    """
    size_order = [desc("size"), desc("group_key")]
    largest_groups = top_k_per_group(
        memberships, ["member"], size_order, min_shared, "place"
    )
    ranked_memberships = materialize(
        memberships.join(
            largest_groups.select("member", "group_key", "place"),
            ["member", "group_key"],
            "left",
        ).fillna(min_shared, ["place"])
    )
    prefix_memberships = ranked_memberships.filter(f"place >= {min_shared}")
    if min_shared == 1:
        return _pair_members_by_key(
            prefix_memberships.withColumn("seeks", lit(True)),
            ["group_key"],
            min_size_ratio,
        )
    return _match_on_two_groups(
        ranked_memberships.filter("in_few"), min_shared, min_size_ratio
    ).unionByName(
        _pair_members_by_key(
            prefix_memberships.withColumn("seeks", ~col("in_few")),
            ["group_key"],
            min_size_ratio,
        )
    )


def _pair_members_by_key(
    members: DataFrame, keys: list[str], min_size_ratio: float = 0.0
) -> DataFrame:
    """Return one row per key and member pair in which at least one member has `seeks` set.

    Each key is salted into buckets (`tile`) according to its size, and rows with `seeks` set are
    replicated to every bucket. This bounds the join fan-out per row, regardless of group size.
    """
    tile_counts = (
        members.groupBy(*keys)
        .agg(count("*").alias("crowd"), bool_or("seeks").alias("sought"))
        .filter("crowd > 1 AND sought")
        .selectExpr(*keys, f"int(ceil(crowd / {_MEMBERS_PER_TILE})) AS tiles")
    )
    # The planner underestimates exploded combinations and replicated rows, so use merge hints to
    # keep it from broadcasting them.
    with_tile_counts = materialize(
        lookup_join(
            members.select(*keys, "member", "set_size", "seeks").hint("merge"),
            tile_counts,
            keys,
        )
    )
    salted_members = with_tile_counts.withColumn(
        "tile", expr("pmod(hash(member), tiles)")
    )
    explode_tiles_sql = "explode(sequence(0, tiles - 1)) AS tile"
    probes = with_tile_counts.filter("seeks").repartition("member")
    replicated_probes = probes.selectExpr(
        *keys, "member AS other", "set_size AS other_size", explode_tiles_sql
    )
    return (
        salted_members.join(replicated_probes.hint("merge"), [*keys, "tile"])
        .filter("other < member OR NOT seeks")
        .filter(
            f"least(set_size, other_size) >= {min_size_ratio} * greatest(set_size, other_size)"
        )
        .selectExpr(
            "least(member, other) AS member_a", "greatest(member, other) AS member_b"
        )
    )


def _match_on_two_groups(
    ranked_memberships: DataFrame, min_shared: int, min_size_ratio: float
) -> DataFrame:
    """Return pairs that share two groups and either reach `min_shared` or share a skipped group."""
    is_skipped = col("place") < min_shared - 1
    keys = ["first_key", "second_key"]
    group_pairs = _combinations(
        ranked_memberships.filter(~is_skipped),
        ["member", "set_size"],
        "group_key",
        keys,
    )
    matches = materialize(
        _pair_members_by_key(
            group_pairs.withColumn("seeks", lit(True)), keys, min_size_ratio
        )
        .groupBy(*PAIR_COLUMNS)
        .count()
    )
    meets_threshold = col("count") >= math.comb(min_shared, 2)
    symmetric_pairs = matches.filter(~meets_threshold).selectExpr(
        *PAIR_COLUMNS,
        "stack(2, member_a, member_b, member_b, member_a) AS (member, other)",
    )
    skipped_group_matches = lookup_join(
        symmetric_pairs, ranked_memberships.filter(is_skipped), "member"
    ).join(
        ranked_memberships.selectExpr("member AS other", "group_key"),
        ["other", "group_key"],
        "left_semi",
    )
    return (
        matches.filter(meets_threshold)
        .select(*PAIR_COLUMNS)
        .union(skipped_group_matches.select(*PAIR_COLUMNS))
    )
