"""Five-stage pipeline from raw documents to training tokens, materializing each stage to Parquet.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last only filter rows, preserving their values and any extra columns. The first stage drops null
and blank texts, and the second drops duplicate rows. Null ids, languages and sources are treated as
ordinary values, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.corpus import read_table
from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.mixing import mix_documents
from shoptrail.llm.plans import train_quality_model, store_tokens
from shoptrail.llm.quality_classifier import drop_low_quality
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.runtime import configure, materialize

# Path of a new directory for the token store. If unset, the store lasts until the application ends.
TOKEN_STORE_CONF_KEY = "spark.shoptrail.tokenStore"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the line quality model on the corpus labels and drop documents scoring below 0.5."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near-duplicates."""
    configure(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, downweighting large sources, languages and topics."""
    configure(spark)
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the documents as token ids, and return each one's location, length and checksum."""
    return store_tokens(docs, configure(spark).conf.get(TOKEN_STORE_CONF_KEY, None))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a corpus directory and return the final result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
