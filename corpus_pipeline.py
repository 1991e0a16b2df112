"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory.
Every stage except the last returns `DOCUMENT_COLUMNS`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.llm.mixing import mix_sources
from funnelhouse.llm.personal_data import redact_personal_data
from funnelhouse.llm.quality import filter_quality_documents
from funnelhouse.llm.queries import tokenize_and_pack, read_table
from funnelhouse.llm.runtime import store
from funnelhouse.llm.simhash import drop_near_duplicates

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_quality_documents(docs.select(DOCUMENT_COLUMNS))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`. Null text stays null."""
    redacted = redact_personal_data(docs.select(DOCUMENT_COLUMNS))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources and randomize row order. Upsampled copies keep their `doc_id`."""
    return mix_sources(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into sequences. Null text yields one end token."""
    return tokenize_and_pack(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("personal_data", redact_pii),
    ("source_mix", resample_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Empty input yields an empty result.

    Each stage's output is materialized as Parquet in the cluster's shared directory.
    """
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
