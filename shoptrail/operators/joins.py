"""Skew-tolerant joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
# Number of hot keys to salt. No remaining key can hold more than 1 / HEAVIEST_KEYS of the rows.
HEAVIEST_KEYS = 10_000


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join many `facts` per key to few `lookup` rows per key, such as sessions to profiles.

    Spark broadcasts `lookup` if its measured size is small enough. Otherwise adaptive execution
    splits skewed partitions across tasks, but only if both sides come directly from a shuffle.
    A lookup that was just aggregated by the join key would skip that shuffle and leave the hot
    key in one task, so it is rebalanced first.

    Skew detection uses compressed size, so it misses large numbers of identical rows. Aggregate
    duplicates before joining, or use `filter_by_key`.
    """
    return facts.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def filter_by_key(
    df: DataFrame, keys: DataFrame, keep: bool = True, sizes: DataFrame | None = None
) -> DataFrame:
    """Semi join `df` to the single-column table `keys`, or anti join if `keep` is false.

    `keys` is broadcast if it is within the row and byte limits. Otherwise only the match results
    for the hottest keys are broadcast, and their rows are salted by input partition for the
    shuffle. Pass `sizes` (the key and its row count), if available, to save a scan of `df`.
    """
    (key,) = keys.columns
    key_count, key_bytes = keys.selectExpr(
        "count(*)", f"sum(octet_length(string({key})))"
    ).first()
    if key_count <= MAX_BROADCAST_KEYS and (key_bytes or 0) <= MAX_BROADCAST_BYTES:
        how = "left_semi" if keep else "left_anti"
        return df.join(broadcast(keys), key, how).selectExpr(*df.columns)

    sizes = df.groupBy(key).count() if sizes is None else sizes.toDF(key, "count")
    # The salt (`_lane`) is an aggregate because the optimizer would remove a literal 0 from the
    # join key.
    filter_keys = keys.groupBy(key).agg(
        expr("min(0) AS _lane"), expr("true AS _listed")
    )
    hot_keys = (
        sizes.orderBy(desc("count"), key)
        .limit(HEAVIEST_KEYS)
        .join(filter_keys, key, "left")
        .selectExpr(key, "_listed IS NOT NULL AS _verdict")
    )
    return (
        df.join(broadcast(hot_keys), key, "left")
        .filter(f"_verdict IS NULL OR _verdict = {keep}")
        .withColumn("_lane", expr("if(_verdict IS NULL, 0, spark_partition_id() + 1)"))
        .join(filter_keys, [key, "_lane"], "left")
        .filter(f"coalesce(_verdict, _listed, false) = {keep}")
        .selectExpr(*df.columns)
    )


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `existing`. `batch` is read twice.

    An anti join cannot broadcast its left side, so it would shuffle the full history even for a
    tiny batch. Finding the existing matches first lets Spark broadcast a small batch instead.
    """
    matched_keys = existing.select(*keys).join(batch, list(keys), "left_semi")
    return batch.join(matched_keys, list(keys), "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
