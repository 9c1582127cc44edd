"""Shared operator utilities: corpus tables, row keys and skew-safe joins.

A row is identified by the composite key of `doc_id` and `text_key`, a hash of its text. IDs may
therefore be null or duplicated, and rows with the same composite key always get the same result.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from shoptrail.operators.joins import lookup_join
from shoptrail.runtime import configure

# Roughly 30 MB as a hash table.
_MAX_BROADCAST_ROWS = 250_000


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table from the corpus directory: documents, labels, pages or benchmark."""
    return configure(spark).read.parquet(f"{location}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a public vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit("")).alias(col_name)


def text_key() -> Column:
    """Return the text hash that distinguishes rows with the same `doc_id`."""
    return xxhash64("text").alias("text_key")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False if null."""
    return expr(f"crc32(string(doc_id)) % {n_folds:d} <=> {fold:d}")


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = _MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count `lookup` and broadcast it if it has at most `max_rows` rows. Assumes fixed-width rows.

    Otherwise, hint a shuffle hash join. That shuffles both sides but avoids sorting the large one,
    and adaptive query execution splits its skewed partitions.
    """
    return (
        broadcast(lookup) if lookup.count() <= max_rows else lookup.hint("shuffle_hash")
    )


def filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame, keep: bool) -> DataFrame:
    """Semi-join `docs` to `doc_keys` on `doc_id` and `text_key`; anti-join if `keep` is false."""
    lookup = broadcast_if_small(doc_keys.select("doc_id", "text_key")).alias("listed")
    condition = expr(
        "docs.doc_id <=> listed.doc_id AND xxhash64(docs.text) = listed.text_key"
    )
    return docs.alias("docs").join(
        lookup, condition, "left_semi" if keep else "left_anti"
    )


def salted_left_join(
    facts: DataFrame, lookup: DataFrame, key: str, salt: Column
) -> DataFrame:
    """Left-join `facts` to `lookup` (one row per key), spreading each key over buckets by `salt`.

    A lookup row is replicated only to the buckets its facts use, so rare keys add no overhead.
    """
    n_buckets = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = facts.withColumn("_lane", pmod(xxhash64(salt), lit(n_buckets)))
    salted_lookup = lookup_join(salted.select(key, "_lane").distinct(), lookup, key)
    return salted.join(salted_lookup, [key, "_lane"], "left").drop("_lane")
