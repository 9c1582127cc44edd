"""Language identification using unigram models over a fixed public subword vocabulary.

Each language has its own piece probabilities, and a text's likelihood sums over all segmentations
of its words. The probabilities are fitted by expectation maximization (EM), with one Spark job per
step over the distinct words of each language. Prediction is a single pass with no shuffle.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, get, lit

from shoptrail.llm.corpus import broadcast_if_small, doc_id, text_key, sanitize_text
from shoptrail.llm.kernels.lattice import PieceTrie, expected_uses, log_likelihoods
from shoptrail.llm.kernels.words import split_normalized_words
from shoptrail.llm.workers import Columns, map_batches, map_partitions
from shoptrail.runtime import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"
# Probability mass spread uniformly over all pieces. It is the same for every language, so that
# unseen words do not favor languages with little training data.
_SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models. `chances` holds probabilities: a row per `trie` piece, a column per language."""

    languages: list[str]
    log_priors: np.ndarray
    trie: PieceTrie
    chances: np.ndarray


def read_pieces(rank_file: str) -> list[bytes]:
    """Read a byte-level vocabulary with one base64-encoded piece and its rank per line."""
    return [
        base64.b64decode(piece) for piece in Path(rank_file).read_bytes().split()[::2]
    ]


def fit_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes],
    sample_per_language: int = 2_000,
    tolerance: float = 0.05,
) -> LanguageModel:
    """Fit a unigram model for each `lang` in `docs` on a hash-based sample of its distinct texts.

    About `sample_per_language` texts are sampled per language, with the total capped at that value
    times the number of languages. EM stops once a step moves at most `tolerance` of any language's
    probability mass. Rows with a null language or no letters are excluded, and priors are computed
    from all remaining rows. Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        f"lang IS NOT NULL AND {_HAS_LETTER}"
    )
    text_keys = materialize(labelled.groupBy("lang", text_key()).count())
    stats = text_keys.groupBy("lang").agg(
        F.sum("count").alias("rows"), count("*").alias("texts")
    )
    stats = stats.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [row.lang for row in stats]
    log_priors = np.log([row.rows for row in stats])
    uniform_probs = np.full((len(pieces), len(languages)), 1 / len(pieces))
    model = LanguageModel(languages, log_priors, PieceTrie(pieces), uniform_probs)
    if not languages:
        return model

    language_id = (array_position(lit(languages), col("lang")) - 1).alias("language")
    # Estimate each text's rank by hash within its language, without sorting.
    texts = get(lit([float(row.texts) for row in stats]), col("language").cast("int"))
    approx_rank = (col("text_key") / 2.0**64 + 0.5) * texts
    sampled_keys = (
        text_keys.select(language_id, "text_key")
        .filter(approx_rank <= sample_per_language)
        .orderBy(approx_rank, "language")
        .limit(sample_per_language * len(languages))
    )
    join_keys = broadcast_if_small(materialize(sampled_keys))
    sample = (
        labelled.select(language_id, text_key(), sanitize_text())
        .join(join_keys, ["language", "text_key"], "left_semi")
        .select("language", "text")
        .distinct()
    )
    words = materialize(
        map_batches(sample, _count_words, "language long, word string, n long")
        .groupBy("language", "word")
        .agg(F.sum("n").alias("n"))
    )
    while True:
        previous = model
        model = replace(model, chances=_run_em_step(words, model))
        if np.abs(model.chances - previous.chances).sum(axis=0).max() <= 2 * tolerance:
            return model


def _count_words(languages: pa.Array, texts: pa.Array) -> Columns:
    words = split_normalized_words(texts, digits=False)
    keys = np.repeat(languages.to_numpy(), words.counts) << 32 | words.codes
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> 32, words.distinct.take(keys & 0xFFFFFFFF), counts


def _run_em_step(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute expected piece counts under `model`, then normalize and smooth them."""
    broadcast_model = words.sparkSession.sparkContext.broadcast(model)

    def compute_expected_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        trie = broadcast_model.value.trie
        probs = broadcast_model.value.chances
        counts = np.zeros_like(probs)
        for batch in batches:
            languages = batch["language"].to_numpy()
            for k in np.unique(languages):
                rows = batch.filter(languages == k)
                counts[:, k] += expected_uses(
                    rows["word"], rows["n"].to_numpy(), trie, probs[:, k]
                )
        nonzero_indices = np.flatnonzero(counts)
        yield nonzero_indices, counts.flat[nonzero_indices]

    partial_counts = map_partitions(
        words, compute_expected_counts, "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_model.destroy()
    counts = np.zeros_like(model.chances)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    return (1 - _SMOOTHING_WEIGHT) * frequencies + _SMOOTHING_WEIGHT / len(counts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, including duplicate and null ids.

    `score` is the posterior probability of `lang_pred`, given the full lowercased text without
    digits or punctuation. Ties are broken by language name. Texts that are null or have no letters
    get `UNDETERMINED` and a score of 0, as do all texts if the model has no languages. Only the id
    and text columns are read.
    """
    if not model.languages:
        return docs.select(doc_id()).withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(ids: pa.Array, texts: pa.Array, has_letter: pa.Array) -> Columns:
        local_model = broadcast_model.value
        words = split_normalized_words(texts, digits=False)
        logits = words.total(
            log_likelihoods(words.distinct, local_model.trie, local_model.chances)
        )
        logits += local_model.log_priors
        posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        predictions = np.where(
            has_letter, logits.argmax(axis=1), len(local_model.languages)
        )
        labels = pa.array([*local_model.languages, UNDETERMINED])
        return ids, labels.take(predictions), np.where(has_letter, posterior, 0.0)

    texts = docs.select(doc_id(), sanitize_text(), expr(f"{_HAS_LETTER} AS has_letter"))
    return map_batches(
        texts, predict_batch, "doc_id long, lang_pred string, score double"
    )
