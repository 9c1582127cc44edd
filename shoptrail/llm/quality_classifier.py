"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

The CRF is fitted on a bounded sample of labelled documents. Scoring is one pass over the full texts
with no shuffle: a document's score is the length-weighted mean of its line marginals.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, size, xxhash64

from shoptrail.llm.corpus import doc_id, text_key, sanitize_text
from shoptrail.llm.kernels.chain_crf import LineCrf, compute_document_quality, fit_crf
from shoptrail.llm.kernels.line_features import N_FEATURES, LineFeatures, describe_lines
from shoptrail.llm.kernels.words import to_list_array, as_runs
from shoptrail.llm.workers import Columns, map_batches, prepare_workers, release_memory


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 200,
    penalty: float = 0.05,
) -> LineCrf:
    """Fit the CRF on `labels` (`doc_id`, `quality` 0 or 1) and the texts of `docs`.

    Up to `max_documents` documents are sampled by hash, then those that are blank or have more
    than `max_lines` lines are dropped. Labels with a null or unknown id, or a null quality, are
    ignored; conflicting labels resolve to the lower one. With no labels, every line scores 0.5.
    """
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(doc_id())
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = (
        docs.select(doc_id(), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(text_key(), "quality", sanitize_text())
    )
    sample = (
        map_batches(
            texts,
            _build_training_examples,
            "key long, quality int, features array<float>, n array<int>",
        )
        .filter(size("n").between(1, max_lines))
        .orderBy("key", "quality")
        .limit(max_documents)
        .toArrow()
    )
    features, _ = as_runs(sample["features"].combine_chunks())
    lines = LineFeatures(
        features.reshape(-1, N_FEATURES), *as_runs(sample["n"].combine_chunks())
    )
    return fit_crf(lines, sample["quality"].to_numpy(), penalty)


def _build_training_examples(
    keys: pa.Array, qualities: pa.Array, texts: pa.Array
) -> Columns:
    features, lengths, counts = describe_lines(texts)
    flat_features = to_list_array(features.ravel(), counts * N_FEATURES)
    return keys, qualities, flat_features, to_list_array(lengths, counts)


def score_quality(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Return `doc_id`, `score` and `line_scores` for each row, including duplicate and null ids.

    `line_scores` holds the probability that each non-blank line is good. Null or blank text has no
    line scores and scores 0. Texts are not truncated; other columns are ignored.
    """

    def score_batch(ids: pa.Array, texts: pa.Array) -> Columns:
        lines = describe_lines(texts)
        marginals = model.marginals(lines)
        line_scores = to_list_array(marginals.astype(np.float32), lines.counts)
        return ids, compute_document_quality(lines, marginals), line_scores

    schema = "doc_id long, score double, line_scores array<float>"
    return map_batches(docs.select(doc_id(), sanitize_text()), score_batch, schema)


def drop_low_quality(
    docs: DataFrame, model: LineCrf, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, preserving all columns."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines in map(describe_lines, batches):
            yield pa.array(compute_document_quality(lines, model.marginals(lines)))
        release_memory()

    prepare_workers(docs.sparkSession)
    return docs.filter(score(sanitize_text()) >= threshold)
