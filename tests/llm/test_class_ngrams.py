"""Test class bigram scores against a token-by-token reference implementation."""

import math
from collections import Counter
from itertools import pairwise
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import plans
from shoptrail.llm.class_ngrams import fit_class_model, score_texts
from shoptrail.llm.statements import UNIGRAM_SCORES_SQL
from tests.comparison import assert_same_rows, to_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, documents

END_TOKEN = " "


def tokens(text: str | None) -> list[str]:
    return [
        *(word.decode() for word in (text or "").encode().lower().split()),
        END_TOKEN,
    ]


def test_baseline_matches_sql_and_model_outperforms_it_on_holdout(
    spark, sample, sample_docs
):
    actual = plans.text_likelihoods(spark, sample).toArrow()
    doc_ids = list(sample_docs.index)
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [crc32(str(n).encode()) % 5 == 1 for n in doc_ids],
        }
    )
    connection = duckdb.connect().register("folds", folds)
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    expected = connection.sql(UNIGRAM_SCORES_SQL).to_arrow_table()
    assert_same_rows(actual.select(expected.column_names), expected)
    holdout = actual.to_pandas().query("held_out")
    assert (holdout.score > holdout.base_score).mean() >= 0.95


@pytest.mark.parametrize("word_units", [0, 12, 10_000])
def test_edge_case_scores_match_reference_for_any_word_unit_limit(odd_docs, word_units):
    training_docs = odd_docs.where("source = 'web'")
    model = fit_class_model(
        training_docs, 5, 1, word_units, ending_units=6, seed_words=4
    )
    suffixes = [*model.units.endings.to_pylist(), None]
    vocab = model.units.words.to_pylist()
    word_to_unit = {END_TOKEN: 0} | {
        word: 1 + len(suffixes) + n for n, word in enumerate(vocab)
    }
    assert len(vocab) <= word_units

    def get_class(word):
        suffix_unit = 1 + suffixes.index(word[-3:] if word[-3:] in suffixes else None)
        return model.classes[word_to_unit.get(word, suffix_unit)]

    train_tokens = [
        word
        for _, text, _, source in EDGE_CASE_ROWS
        if source == "web"
        for word in tokens(text)
    ]
    word_counts = Counter(train_tokens)
    bigram_counts = Counter(pairwise(map(get_class, [END_TOKEN, *train_tokens])))
    assert {
        bigram: n for bigram, n in np.ndenumerate(model.class_counts) if n
    } == bigram_counts
    transitions = model.transitions()
    assert transitions.sum(axis=1) == pytest.approx(1)
    class_totals = [0.5 * (k > 0) for k in range(5)]
    for word, n in word_counts.items():
        class_totals[get_class(word)] += n + 0.5

    def compute_score(words):
        return sum(
            math.log10(
                transitions[prev_class, word_class]
                * (word_counts[word] + 0.5)
                / class_totals[word_class]
            )
            for word, (prev_class, word_class) in zip(
                words, pairwise(map(get_class, [END_TOKEN, *words]))
            )
        )

    tokenized = [(doc_id, tokens(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected_counts = [
        (doc_id, len(words), sum(word in word_counts for word in words))
        for doc_id, words in tokenized
    ]
    expected_scores = sorted(compute_score(words) for _, words in tokenized)
    rows = score_texts(odd_docs, model).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected_counts)
    assert sorted(row.score for row in rows) == pytest.approx(
        expected_scores, rel=1e-10
    )


def test_scrambled_word_order_increases_perplexity(spark):
    sentences = [
        f"{article} {noun} {verb}"
        for article in ("the", "a")
        for noun in ("cat", "dog", "fox")
        for verb in ("runs", "sleeps")
    ]
    model = fit_class_model(documents(spark, sentences[1:] * 50), 4)
    eval_docs = documents(spark, [sentences[0], "cat the runs"])
    grammatical, scrambled = sorted(score_texts(eval_docs, model).collect())
    assert grammatical.unigram_score == pytest.approx(scrambled.unigram_score)
    assert 10 * grammatical.perplexity < scrambled.perplexity


def test_clustering_separates_words_with_same_suffix(spark):
    nouns, verbs = ([f"{prefix}{n}ing" for n in range(20)] for prefix in "nv")
    common = ["the cat will run", "the dog will eat"] * 200
    docs = documents(
        spark,
        common + [f"the {noun} will {verb}" for noun, verb in zip(nouns, verbs)] * 3,
    )
    model = fit_class_model(docs, 5, min_count=3, seed_words=6)

    def get_classes(words):
        return set(model.classes[model.units.of(pa.array(words))])

    assert (
        get_classes(nouns)
        == get_classes(["cat"])
        != get_classes(["run"])
        == get_classes(verbs)
    )


def test_model_fit_on_empty_table_treats_all_tokens_as_unknown(spark, no_docs):
    model = fit_class_model(no_docs)
    assert score_texts(no_docs, model).isEmpty()
    row = score_texts(documents(spark, ["some words"]), model).first()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        0,
    ) and -10 < row.score < 0
