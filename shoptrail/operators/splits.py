"""Split a DataFrame into consecutive ranges, for example to replay incremental loads."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def split_at(df: DataFrame, split_col: Column, boundaries: Sequence) -> list[DataFrame]:
    """Split into `len(boundaries) + 1` ranges of the form [start, end). Nulls go in the last."""
    splits = []
    for start, end in pairwise([None, *boundaries, None]):
        from_start = lit(True) if start is None else split_col >= start
        in_range = (
            from_start | split_col.isNull()
            if end is None
            else from_start & (split_col < end)
        )
        splits.append(df.filter(in_range))
    return splits


def split_evenly(df: DataFrame, split_col: Column, num_splits: int) -> list[DataFrame]:
    """Split into similarly sized ranges of a numeric column, keeping equal values together."""
    probabilities = [i / num_splits for i in range(1, num_splits)]
    boundaries = df.select(split_col.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    return split_at(df, split_col, boundaries or [0] * len(probabilities))
