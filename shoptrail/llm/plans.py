"""Predefined jobs that each apply one operator to an entire corpus directory.

Jobs that train a model hold out one fold of the documents, assigned by a checksum of the id, and
flag it as `held_out` so that the model can be evaluated on unseen text.
"""

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shoptrail.llm.class_ngrams import fit_class_model, score_texts
from shoptrail.llm.corpus import in_fold, read_table, resolve_tokenizer_path
from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.kernels.chain_crf import LineCrf
from shoptrail.llm.language_id import (
    fit_language_model,
    identify_languages,
    read_pieces,
)
from shoptrail.llm.mixing import sample_mixture
from shoptrail.llm.page_differencing import extract_main_text
from shoptrail.llm.quality_classifier import fit_quality_model, score_quality
from shoptrail.llm.quality_rules import apply_quality_rules
from shoptrail.llm.secret_scan import KNOWN_FORMATS, RANDOM_KIND, scan_secrets
from shoptrail.llm.simhash import find_near_duplicate_groups
from shoptrail.llm.token_store import Shard, TokenStore
from shoptrail.llm.workers import Columns
from shoptrail.runtime import scratch_folder

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "word_bpe_49k.json"


def train_quality_model(spark: SparkSession, location: str) -> LineCrf:
    """Fit the line-level CRF on the corpus labels, holding out a third of them."""
    labels = read_table(spark, location, "labels").filter(~in_fold(1, 3))
    return fit_quality_model(read_table(spark, location, "documents"), labels)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document from 0 (lowest quality) to 1, and predict its quality label."""
    scores = score_quality(
        read_table(spark, location, "documents"), train_quality_model(spark, location)
    )
    return scores.select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        expr("size(line_scores) AS n_lines"),
        expr("size(filter(line_scores, good -> good < 0.5)) AS n_bad_lines"),
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, location, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, location, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared_lines"
    )


def text_likelihoods(spark: SparkSession, location: str) -> DataFrame:
    """Score every document with a class-based bigram model and a unigram baseline."""
    docs = read_table(spark, location, "documents")
    held_out = in_fold(1, 5)
    model = fit_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Sample half of the tokens, downweighting large sources, languages and topics."""
    return sample_mixture(read_table(spark, location, "documents")).drop("text_key")


def document_languages(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict the language of every document."""
    docs = read_table(spark, location, "documents")
    held_out = in_fold(2, 4)
    pieces = read_pieces(resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~held_out), pieces)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def rule_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Compute text statistics for every document and flag whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, location, "documents"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Report the benchmark items found in each document and their maximum coverage."""
    docs, benchmark = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "coalesce(array_max(matches.coverage), 0D) AS coverage",
        "array_join(matches.item_id, ',') AS items",
    )


def token_shards(spark: SparkSession, location: str) -> DataFrame:
    """Store every document as token ids and return per-document metadata read from the shards."""
    return store_tokens(read_table(spark, location, "documents"))


def store_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's offset, length and checksum.

    If `path` is omitted, the store is temporary and lasts until the application ends.
    """
    spark = docs.sparkSession
    store = TokenStore(spark, path or scratch_folder(spark, "tokens"))
    store.write(docs, resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir))
    return store.map_shards(
        _compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _compute_checksums(shard: Shard) -> Columns:
    doc_tokens = np.split(
        shard.matrix.decode().astype("<u4"), np.cumsum(shard.lengths)[:-1]
    )
    return (
        shard.doc_ids,
        shard.doc_starts,
        shard.lengths,
        [crc32(ids) for ids in doc_tokens],
    )


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the known-format matches."""
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    known_spans = f"filter(spans, s -> s.kind != '{RANDOM_KIND}')"
    return scan_secrets(read_table(spark, location, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}"
            for k in KNOWN_FORMATS
        ),
        f"sha2({format_spans(known_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


JOBS = (
    quality_scores,
    near_duplicates,
    page_texts,
    text_likelihoods,
    source_mixture,
    document_languages,
    rule_verdicts,
    benchmark_leaks,
    token_shards,
    secret_spans,
)
