"""Skew-tolerant window operations over ordered rows.

A window partitioned by session or user puts all of a bot's rows into one task. These operators
split each key's rows into contiguous slices, process the slices in parallel, and then use a few
rows per slice to correct the results across slice boundaries. The output matches a plain window.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnotnull,
    lead,
    row_number,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from shoptrail.operators.joins import lookup_join
from shoptrail.runtime import materialize

SLICE_COLUMN = "_slice"

_HOUR_MICROS = 3_600_000_000
_VALUES_PER_SLICE = 65_536


def with_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df` into similarly sized slices and add the partition ID as `SLICE_COLUMN`.

    Slice IDs increase with `order_by`. The boundaries are sampled, so the result is materialized
    to keep them consistent across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def with_lead_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    slice_by: Column,
    lead_specs: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add values from later rows of the same key, as `lead` does.

    `lead_specs` maps each output column to a source column and an offset. `order_by` must be
    unique within a key, and `slice_by` must be non-decreasing in that order.
    """
    max_offset = max(offset for _, offset in lead_specs.values())
    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy(*order_by)

    def build_lead_columns(window) -> dict[str, Column]:
        return {name: lead(*spec).over(window) for name, spec in lead_specs.items()}

    slice_leads = df.withColumn(SLICE_COLUMN, slice_by).withColumns(
        {
            "_opens": row_number().over(slice_window) <= max_offset,
            "_closes": lead(SLICE_COLUMN, max_offset).over(slice_window).isNull(),
            **build_lead_columns(slice_window),
        }
    )
    boundary_leads = (
        slice_leads.filter("_opens OR _closes")
        .withColumns(build_lead_columns(key_window))
        .filter("_closes")
    )
    return (
        slice_leads.filter("NOT _closes")
        .unionByName(boundary_leads)
        .drop(SLICE_COLUMN, "_opens", "_closes")
    )


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    slice_width: int,
    agg_func: Callable[[Column | str], Column],
    value_col: Column | str,
) -> DataFrame:
    """Add the running aggregate in each slice (`_here`) and that of prior slices (`_before`)."""
    sliced = df.withColumn(SLICE_COLUMN, floor(position / slice_width))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_aggregates = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(agg_func(value_col).alias("_before"))
        .withColumn("_before", agg_func("_before").over(preceding_window))
        .filter("_before IS NOT NULL")
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(position)
    slice_aggregates = sliced.withColumn(
        "_here", agg_func(value_col).over(slice_window)
    )
    return slice_aggregates.join(preceding_aggregates, [*keys, SLICE_COLUMN], "left")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    slice_width: int,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value_col` per key, up to and including each row's `position`.

    A slice spans `slice_width` positions. `df` is read twice and should have few rows per position.
    """
    total = expr("coalesce(_here, 0) + coalesce(_before, 0)").alias(output_col)
    return _running_aggregate(df, keys, position, slice_width, F.sum, value_col).select(
        *df.columns, total
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    slice_width: int,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the key's latest non-null `value_col` at or before each row's `position`.

    Ties on position resolve to the greatest value. A slice spans `slice_width` positions. `df` is
    read twice and should have few rows per position.
    """
    positioned_value = struct(position.alias("position"), col(value_col).alias("value"))
    observation = when(isnotnull(value_col), positioned_value)
    latest_value = expr("greatest(_here, _before).value").alias(output_col)
    return _running_aggregate(
        df, keys, position, slice_width, F.max, observation
    ).select(*df.columns, latest_value)


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, left_time_col: str, right_time_col: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The right columns are null if there is no match. `right` should have one row per key and
    timestamp. Both sides are unioned into one timeline, so the cost scales with the sum of their
    sizes rather than the product.
    """
    left = materialize(left)
    right_payload = struct(*[name for name in right.columns if name != key]).alias(
        "_found"
    )
    left_timestamps = left.filter(isnotnull(key)).select(key, left_time_col).distinct()
    right_records = right.select(
        key, col(right_time_col).alias(left_time_col), right_payload
    )
    timeline = materialize(
        left_timestamps.unionByName(right_records, allowMissingColumns=True)
    )
    matches = (
        forward_fill(
            timeline,
            [key],
            unix_micros(left_time_col),
            _HOUR_MICROS,
            "_found",
            "_match",
        )
        .filter("_found IS NULL")
        .select(key, left_time_col, "_match.*")
    )
    return lookup_join(left, matches, [key, left_time_col], "left")


def lower_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Return each group's exact lower median: position ceil(n / 2) of its n sorted integers.

    `histogram` holds each group's distinct values and their frequencies.
    """
    group_sizes = histogram.groupBy(*keys).agg(F.sum(weight_col).alias("_size"))
    cumulative_counts = running_total(
        histogram, keys, col(value_col), _VALUES_PER_SLICE, weight_col, "_place"
    )
    upper_half = lookup_join(cumulative_counts, group_sizes, keys).filter(
        "2 * _place >= _size"
    )
    return upper_half.groupBy(*keys).agg(F.min(value_col).alias(output_col))
