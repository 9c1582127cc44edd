"""Score texts with a Brown class bigram model: P(word | class) * P(class | previous class).

Each text is tokenized into ASCII-lowercased words followed by one end token. Exact counts of all
training words are kept in a distributed table. Exchange clustering operates on units: individual
words, or groups of words that share a suffix and are too rare to cluster individually. It is
initialized on a small matrix of the most frequent units, reassigning one unit at a time. Passes
over the full corpus then reassign all units at once, as Spark jobs, until the likelihood converges.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id

from shoptrail.llm.cell_counts import count_cells
from shoptrail.llm.corpus import doc_id, sanitize_text
from shoptrail.llm.kernels.exchange import (
    find_best_classes,
    count_class_bigrams,
    exchange_classes,
    log_likelihood,
)
from shoptrail.llm.kernels.words import (
    EncodedWords,
    to_list_array,
    as_runs,
    run_ids,
    run_sums,
    split_words,
)
from shoptrail.llm.workers import Columns, map_batches, map_partitions
from shoptrail.operators.joins import lookup_join
from shoptrail.runtime import materialize, release_materialized

# Additive smoothing pseudocount, applied to every count and to one unknown word per class.
_SMOOTHING = 0.5
# Weight, in tokens, of the class frequency prior in each row of the transition matrix.
_TRANSITION_PRIOR = 50
_SUFFIX_LENGTH = 3
# Longer words are never broadcast, which bounds broadcast size in bytes as well as in rows.
_IS_SHORT_WORD = "octet_length(word) <= 64"
_MAX_BUFFERED_WORDS = 500_000


@dataclass(frozen=True)
class UnitVocabulary:
    """Mapping from words to the IDs of their clustering units.

    IDs are assigned in order: the end token, rare words grouped by suffix (`endings`), all other
    rare words, then `words`. `words` is sorted by descending `counts`, and `distinct_words` is the
    number of words in each unit.
    """

    endings: pa.StringArray
    words: pa.StringArray
    counts: np.ndarray
    distinct_words: np.ndarray

    @property
    def first_word(self) -> int:
        """The unit ID of the most frequent word."""
        return len(self.endings) + 2

    def of(self, words: pa.StringArray) -> np.ndarray:
        """Return the unit ID of each word."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return np.where(
            indices < 0,
            _lookup_suffix_units(words, self.endings),
            self.first_word + indices,
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model. `vocabulary` (`word`, `n`) grows with the corpus; other fields are bounded."""

    vocabulary: DataFrame
    units: UnitVocabulary
    classes: np.ndarray
    class_counts: np.ndarray

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.class_counts.sum())

    @property
    def train_texts(self) -> int:
        """The number of training texts, which equals the number of end tokens."""
        return int(self.class_counts[0].sum())

    def transitions(self) -> np.ndarray:
        """Return P(class | previous class), smoothed towards the class frequencies."""
        class_totals = self.class_counts.sum(axis=1)
        prior = (
            _TRANSITION_PRIOR
            * (class_totals + _SMOOTHING)
            / (class_totals + _SMOOTHING).sum()
        )
        return (self.class_counts + prior) / (class_totals + _TRANSITION_PRIOR)[:, None]

    def class_masses(self) -> np.ndarray:
        """Return the denominators that normalize smoothed word counts to P(word | class)."""
        words_per_class = np.bincount(
            self.classes, self.units.distinct_words, len(self.class_counts)
        )
        return self.class_counts.sum(axis=1) + _SMOOTHING * (words_per_class + 1)


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    min_count: int = 30,
    max_word_units: int = 500_000,
    ending_units: int = 768,
    seed_words: int = 1_024,
    tolerance: float = 0.005,
) -> ClassBigramModel:
    """Count the words in `docs` and cluster them into `n_classes`, including one for the end token.

    A word gets its own unit if it occurs at least `min_count` times and is among the
    `max_word_units` most frequent, which bounds the broadcast size. Clustering is initialized from
    the `seed_words` most frequent words and stops after the first pass that improves the
    log-likelihood by at most `tolerance` nats per token.

    Null text is treated as empty and contributes one end token. Duplicate rows count each time.
    Frequency ties are broken by code point. Empty input yields a model with an empty vocabulary.
    """
    texts = docs.select(sanitize_text())
    sc = docs.sparkSession.sparkContext
    partial_counts = map_partitions(texts, _count_words, "word string, n long")
    vocabulary = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    units = _build_unit_vocabulary(vocabulary, min_count, max_word_units, ending_units)
    sequences = materialize(_encode_unit_sequences(texts, sc.broadcast(units)))

    classes, class_counts = _initialize_classes(sequences, units, seed_words, n_classes)
    gain = np.inf
    while gain > tolerance * class_counts.sum():
        new_classes = _reassign_classes(sequences, sc.broadcast(classes), class_counts)
        new_class_counts = _count_bigrams(
            sequences, sc.broadcast(new_classes), n_classes
        )
        if (
            gain := log_likelihood(new_class_counts) - log_likelihood(class_counts)
        ) > 0:
            classes = new_classes
            class_counts = new_class_counts
    release_materialized(sequences)
    return ClassBigramModel(vocabulary, units, classes, class_counts)


def _words(texts: pa.Array) -> EncodedWords:
    return split_words(pc.ascii_lower(texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial word counts, pre-aggregated across batches on the worker."""
    buffer: list[pa.Table] = []

    def flush_buffer() -> Columns:
        totals = (
            pa.concat_tables(buffer)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        buffer.clear()
        return totals["word"].combine_chunks(), totals["n_sum"].combine_chunks()

    for batch in batches:
        words = _words(batch["text"])
        buffer.append(pa.table({"word": words.distinct, "n": np.bincount(words.codes)}))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _lookup_suffix_units(words: pa.StringArray, suffixes: pa.StringArray) -> np.ndarray:
    indices = pc.index_in(pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH), suffixes)
    return 1 + indices.fill_null(len(suffixes)).to_numpy()


def _build_unit_vocabulary(
    vocabulary: DataFrame, min_count: int, max_words: int, n_suffixes: int
) -> UnitVocabulary:
    # Select words by a frequency threshold to avoid sorting the full vocabulary.
    eligible = vocabulary.filter(f"n >= {min_count:d} AND {_IS_SHORT_WORD}")
    histogram = (
        eligible.groupBy("n").count().orderBy(desc("n")).limit(max_words).toArrow()
    )
    thresholds = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_words
    ]
    top_words = eligible.filter(
        f"n >= {thresholds[-1]}" if len(thresholds) else "false"
    ).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    top_suffixes = (
        vocabulary.groupBy(expr(f"right(word, {_SUFFIX_LENGTH}) AS ending"))
        .count()
        .orderBy(desc("count"), "ending")
        .limit(n_suffixes)
        .toArrow()
    )
    suffixes = top_suffixes["ending"].combine_chunks()
    words = top_words["word"].combine_chunks()
    unit_sizes = [0, *top_suffixes["count"].to_pylist()]
    unit_sizes.append(vocabulary.count() - sum(unit_sizes))
    unit_sizes -= np.bincount(
        _lookup_suffix_units(words, suffixes), minlength=len(unit_sizes)
    )
    return UnitVocabulary(
        suffixes,
        words,
        top_words["n"].to_numpy(),
        np.append(unit_sizes, np.ones(len(words))),
    )


def _to_unit_ids(words: EncodedWords, code_to_unit: np.ndarray) -> np.ndarray:
    """Return the unit ID of every token. The final end token also serves as the start token."""
    return np.insert(code_to_unit[words.codes], np.cumsum(words.counts), 0)


def _encode_unit_sequences(texts: DataFrame, units: Broadcast) -> DataFrame:
    """Encode texts as packed unit IDs so that later passes skip tokenization and word lookup."""

    def encode_batch(texts: pa.Array) -> Columns:
        words = _words(texts)
        return [
            [
                _to_unit_ids(words, units.value.of(words.distinct))
                .astype(np.int32)
                .tobytes()
            ]
        ]

    return map_batches(texts, encode_batch, "units binary")


def _unpack_sequences(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.frombuffer(packed.as_buffer(), np.int32) for packed in batch["units"])


def _count_bigrams(
    sequences: DataFrame, unit_to_group: Broadcast, n_groups: int
) -> np.ndarray:
    """Collect the bigram count matrix for groups of units. `n_groups` must be small."""

    def extract_bigrams(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for unit_ids in _unpack_sequences(batch):
            group_ids = unit_to_group.value[unit_ids]
            yield np.roll(group_ids, 1), group_ids

    def to_rows(row_indices: np.ndarray, counts: np.ndarray) -> Columns:
        return row_indices, to_list_array(
            counts.ravel(), np.full(len(row_indices), n_groups)
        )

    matrix_rows = count_cells(
        sequences,
        extract_bigrams,
        (n_groups, n_groups),
        to_rows,
        "line long, n array<double>",
    )
    bigrams = np.zeros((n_groups, n_groups))
    for batch in matrix_rows.toArrow().to_batches():
        bigrams[batch["line"].to_numpy()] = as_runs(batch["n"])[0].reshape(-1, n_groups)
    return bigrams


def _initialize_classes(
    sequences: DataFrame, units: UnitVocabulary, seed_words: int, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial classes and their bigram counts, grouping non-seed words by suffix."""
    n_groups = units.first_word + min(seed_words, len(units.words))
    suffix_units = _lookup_suffix_units(units.words[seed_words:], units.endings)
    unit_to_group = np.append(np.arange(n_groups), suffix_units).astype(np.int32)
    bigrams = _count_bigrams(
        sequences,
        sequences.sparkSession.sparkContext.broadcast(unit_to_group),
        n_groups,
    )
    classes = exchange_classes(bigrams, n_classes)
    return classes[unit_to_group], count_class_bigrams(bigrams, classes, n_classes)


def _reassign_classes(
    sequences: DataFrame, classes: Broadcast, class_counts: np.ndarray
) -> np.ndarray:
    """Return the best class for each unit, given the classes of adjacent tokens in the corpus."""

    def extract_contexts(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for unit_ids in _unpack_sequences(batch):
            class_ids = classes.value[unit_ids]
            yield unit_ids, np.roll(class_ids, 1)
            yield unit_ids, np.roll(class_ids, -1) + len(class_counts)

    def find_class_updates(unit_ids: np.ndarray, counts: np.ndarray) -> Columns:
        best_classes = find_best_classes(counts, class_counts)
        should_update = (
            (unit_ids > 0)
            & counts.any(axis=1)
            & (best_classes != classes.value[unit_ids])
        )
        return unit_ids[should_update], best_classes[should_update]

    shape = len(classes.value), 2 * len(class_counts)
    updates = count_cells(
        sequences, extract_contexts, shape, find_class_updates, "unit long, best long"
    ).toArrow()
    new_classes = classes.value.copy()
    new_classes[updates["unit"].to_numpy()] = updates["best"].to_numpy()
    return new_classes


def score_texts(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Score each row of `docs`, including duplicate and null IDs. Extra columns are ignored.

    The output columns are `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` (the
    text's log10 probability), `perplexity` and `unigram_score` (a baseline with the same
    smoothing). Null text is treated as empty, and texts are never truncated.

    Counts for words with their own unit are broadcast, which removes the hot keys from the lookup
    join for the remaining words.
    """
    partial_scores = _score_frequent_words(docs, model)
    indexed_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_word_scores = (
        lookup_join(
            indexed_scores.selectExpr("row", "inline(rare)"), model.vocabulary, "word"
        )
        .groupBy("row")
        .agg(
            expr("sum(times) AS rare_known"),
            expr(f"sum(times * log10(1 + n / {_SMOOTHING}D)) AS rare_lift"),
        )
    )
    vocab_size = model.units.distinct_words.sum() + (model.train_texts > 0)
    unknown_log_prob = np.log10(
        _SMOOTHING / (model.train_tokens + _SMOOTHING * (vocab_size + 1))
    )
    lift = expr("lift + coalesce(rare_lift, 0D)")
    return (
        indexed_scores.join(rare_word_scores, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            expr("n_known + coalesce(rare_known, 0) AS n_known"),
            (col("n_tokens") * float(unknown_log_prob) + lift).alias("unigram_score"),
            (col("score_if_unknown") + lift).alias("score"),
        )
        .withColumn("perplexity", expr("power(10, -score / n_tokens)"))
    )


def _score_frequent_words(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Return each text's all-unknown baseline score, frequent-word `lift` and remaining words."""
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.units, model.classes)
    )
    n_end_tokens = model.train_texts
    base_log_probs = np.log10(model.transitions() * _SMOOTHING / model.class_masses())

    def score_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        (units, classes), words = model_broadcast.value, _words(texts)
        code_to_unit = units.of(words.distinct)
        counts = np.append(np.zeros(units.first_word), units.counts)[code_to_unit]
        class_ids = classes[_to_unit_ids(words, code_to_unit)]
        return (
            doc_ids,
            words.counts + 1,
            words.total(counts > 0).astype(np.int64) + (n_end_tokens > 0),
            run_sums(
                base_log_probs[np.roll(class_ids, 1), class_ids], words.counts + 1
            ),
            words.total(np.log10(1 + counts / _SMOOTHING))
            + np.log10(1 + n_end_tokens / _SMOOTHING),
            _count_words_per_text(words, counts == 0),
        )

    schema = """doc_id long, n_tokens long, n_known long, score_if_unknown double, lift double,
        rare array<struct<word: string, times: long>>"""
    return map_batches(docs.select(doc_id(), sanitize_text()), score_batch, schema)


def _count_words_per_text(words: EncodedWords, word_mask: np.ndarray) -> pa.ListArray:
    """Return each text's distinct words selected by `word_mask`, with their occurrence counts."""
    keys = (run_ids(words.counts) << 32 | words.codes)[word_mask[words.codes]]
    keys, counts = np.unique(keys, return_counts=True)
    field_arrays = [words.distinct.take(keys & 0xFFFFFFFF), counts]
    entries_per_text = np.bincount(keys >> 32, minlength=len(words.counts))
    return to_list_array(
        pa.StructArray.from_arrays(field_arrays, ["word", "times"]), entries_per_text
    )
