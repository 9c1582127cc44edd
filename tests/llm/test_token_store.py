"""Round-trip tests for the token store."""

import random
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shoptrail.llm import plans
from shoptrail.llm.corpus import resolve_tokenizer_path
from shoptrail.llm.kernels import encoding
from shoptrail.llm.token_store import TokenStore
from tests.comparison import to_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path(plans.TRAINING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        (plans.TRAINING_TOKENIZER, encoding.WordEncoder),
        ("byte_bpe_50k.json", encoding.Encoder),
    ],
)
def test_batch_encoding_matches_tokenizer_under_cache_eviction(monkeypatch, name, kind):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 500)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(0)
    encoder = encoding.encoder_for(tokenizer.to_str())
    texts = [row[1] or "" for row in EDGE_CASE_ROWS]
    assert type(encoder) is kind
    fragments = [*"aSsTé×÷ÉΣ字1 \n\xa0\u0301\u0338\u0958.,'=<#", "ll", "word"]
    random_batches = [
        ["".join(rng.choices(fragments, k=size)) for size in range(25)]
        for _ in range(200)
    ]
    for batch in (texts[:3], texts[3:7], texts[7:], ["<|ENDOFTEXT|>"], *random_batches):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        token_ids, counts = encoder.encode(pa.array(batch))
        assert [
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, np.cumsum(counts)[:-1])
        ] == expected


def test_sample_round_trips_in_doc_id_order(spark, sample, sample_docs, encode):
    token_ids = sample_docs.text.sort_index().map(encode)
    checksums = [crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids]
    expected = zip(
        token_ids.index,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert to_multiset(plans.token_shards(spark, sample)) == to_multiset(expected)


def test_queries_treat_shards_as_one_contiguous_sequence(
    spark, settings, tmp_path, vocabulary, encode
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [generate_text(i, 10 + i) for i in range(60)]
    docs = documents(spark, texts).repartition(3)
    TokenStore(spark, str(tmp_path)).write(docs, vocabulary, shard_tokens=300)
    store = TokenStore(spark, str(tmp_path))
    doc_ids, token_ids = zip(
        *(
            (doc_id, token_id)
            for doc_id, text in enumerate(texts)
            for token_id in encode(text)
        )
    )
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 12
    assert to_multiset(store.stretch(250, 2_000)) == to_multiset(
        list(enumerate(token_ids))[250:2_000]
    )
    assert store.stretch(len(token_ids), len(token_ids) + 5).isEmpty()
    for token_id in (encode("the")[0], 49_000):
        expected = [
            (doc_ids[offset], offset)
            for offset, token in enumerate(token_ids)
            if token == token_id
        ]
        assert to_multiset(store.occurrences(token_id)) == to_multiset(expected)
        assert store.count(token_id) == len(expected)
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(docs, vocabulary)


def test_stores_every_edge_case_row(spark, odd_docs, tmp_path, vocabulary, encode):
    store = TokenStore(spark, str(tmp_path)).write(
        odd_docs, vocabulary, shard_tokens=1_000
    )
    rows = sorted(store.documents().collect(), key=lambda row: row.start)
    assert to_multiset((row.doc_id, *row.ids) for row in rows) == to_multiset(
        (doc_id, *encode(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        doc_id for doc_id, *_ in EDGE_CASE_ROWS if doc_id
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]


def test_empty_input_yields_empty_store(spark, no_docs, tmp_path, vocabulary):
    store = TokenStore(spark, str(tmp_path)).write(no_docs, vocabulary)
    assert store.documents().isEmpty() and store.count(1) == 0
