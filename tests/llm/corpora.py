"""Builders for small test corpora. All text is synthetic, and some is deliberately low quality."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int"
BENCHMARK_SCHEMA = "item_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"
# Column names that the operators use internally or in their output.
CLASHING_NAMES = (
    """score row text_key fingerprint words word cell topic weight probability sampled
    kept spans lines language place found host path content_key n_tokens quality docs listed
    count""".split()
)

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "fi": "kä ys ll uu ssa kk ja tt öi vä".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
_STOPWORDS = {"en": "the of and to a", "fi": "on ja ei se että", "ru": "и в не он я"}


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, padding missing trailing values with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create English documents from a single source, with IDs starting at 0."""
    return table(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with colliding names that operators must not read, drop or fail on."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def generate_text(seed: int, n_words: int = 80, lang: str = "en") -> str:
    """Generate synthetic text with ten words per sentence and two sentences per line."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_STOPWORDS[lang].split())
        return "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))

    words = [generate_word() for _ in range(n_words)]
    sentences = [
        " ".join(words[n : n + 10]).capitalize() + "." for n in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 2]) for n in range(0, len(sentences), 2)
    )


def junk(seed: int, n_words: int = 80) -> str:
    """Generate low-quality text with symbol noise, all caps or repeated words."""
    text = generate_text(seed, n_words)
    if seed % 3 == 0:
        return text.replace(" ", "### ")
    if seed % 3 == 1:
        return text.upper().replace(" ", "!! ")
    return " ".join(word for word in text.split()[:4] for _ in range(n_words // 4))


LONG_TEXT = generate_text(99, 60_000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c\n", "en", None),
    (4, "x", None, "web"),
    (5, "Two\x0bWORDS", "en", "web"),
    (6, "É\xa0é İ \U0001f600 台灯\x00 <|endoftext|> it's\x85ΟΔΟΣ \x1c e ́", "fi", ""),
    (7, "12 34 ... !", "en", "web"),
    (8, LONG_TEXT, "en", "books"),
    (9, "y" * 30_000, "en", "books"),
    *[(10, generate_text(10), "en", "web")] * 2,
    (11, generate_text(11), "en", "web"),
    (11, generate_text(12, lang="fi"), "fi", "web"),
    (None, generate_text(13), "en", "web"),
    (None, generate_text(14, lang="ru"), "ru", None),
    (None, None, None, None),
    (-(2**63), generate_text(15), None, "web"),
    (2**63 - 1, generate_text(15), "en", "books"),
]
