"""Top-k and global ranking operators that never sort an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, desc, expr, lit

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sequences import SLICE_COLUMN, with_range_slices

SortOrder = Sequence[Column | str]


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1.

    Because `k` is a literal, each input task keeps only its local top `k` rows per group, which
    shrinks skewed groups before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k:d}")


def top_k_overall(
    rows: DataFrame, order_by: SortOrder, k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the top `k` rows, numbered from 1. Only those rows are coalesced into one task."""
    top_rows = (
        rows.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn(rank_col, expr("int(monotonically_increasing_id()) + 1"))


def latest_per_key(rows: DataFrame, key: str, version: str = "loaded_at") -> DataFrame:
    """Deduplicate by `key`, keeping the full row with the highest `version`."""
    return top_k_per_group(rows, [key], [desc(version)], 1, "_place").drop("_place")


def with_row_number(
    rows: DataFrame, order_by: SortOrder, rank_col: str = "rank_no"
) -> DataFrame:
    """Add a global row number starting at 1, following the total order `order_by`.

    Rows are numbered within evenly sized range partitions, then offset by the row count of the
    preceding partitions.
    """
    sliced = with_range_slices(rows, order_by)
    preceding_window = Window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # The unpartitioned window sees one row per shuffle partition, regardless of input size.
    offsets = (
        sliced.groupBy(SLICE_COLUMN)
        .count()
        .select(
            SLICE_COLUMN,
            coalesce(F.sum("count").over(preceding_window), lit(0)).alias("_offset"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*order_by)
    )
    numbered = sliced.withColumn(rank_col, row_number).join(
        broadcast(offsets), SLICE_COLUMN
    )
    return numbered.withColumn(rank_col, expr(f"{rank_col} + _offset")).drop(
        SLICE_COLUMN, "_offset"
    )


def rank_by_count(
    rows: DataFrame, count_col: str, rank_col: str, total_rows_col: str
) -> DataFrame:
    """Add a rank by descending `count_col` and the total row count. Ties share a rank.

    Only distinct counts are sorted. Counts that sum to n have at most sqrt(2n) + 1 distinct values.
    """
    preceding_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = (
        rows.groupBy(count_col)
        .agg(count("*").alias("_ties"))
        .select(
            count_col,
            (coalesce(F.sum("_ties").over(preceding_window), lit(0)) + 1).alias(
                rank_col
            ),
            F.sum("_ties").over(full_window).alias(total_rows_col),
        )
    )
    return lookup_join(rows, ranks, count_col)
