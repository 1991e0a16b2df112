"""Queries that run each operator on a full input table and return a compact result summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.llm.language_model import train_and_score
from funnelhouse.llm.main_text import extract_main_text
from funnelhouse.llm.mixing import mix_sources
from funnelhouse.llm.packing import SEQUENCE_TOKENS, pack_pieces
from funnelhouse.llm.personal_candidates import BASE_DETECTORS
from funnelhouse.llm.personal_data import find_pii
from funnelhouse.llm.quality import assess_document_quality
from funnelhouse.llm.search import quantize_vector, top_k
from funnelhouse.llm.simhash import simhash_groups
from funnelhouse.llm.substrings import remove_repeated_passages
from funnelhouse.llm.token_files import read_token_files, write_token_files
from funnelhouse.llm.tokenizing import tokenize
from funnelhouse.scratch import Scratch


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample and shuffle documents, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams seen in an earlier document, and hash the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its connected component.

    Documents are connected if their fingerprints have a Hamming distance of at most 4.
    """
    groups = simhash_groups(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    held_out = F.expr("crc32(string(doc_id)) % 10 = 0")
    return train_and_score(read_table(spark, data_dir), held_out)


def tokenize_and_pack(documents: DataFrame) -> DataFrame:
    """Return each document chunk's token ID checksum and its position in a packed sequence."""
    chunks = tokenize(documents, piece_tokens=SEQUENCE_TOKENS)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences using `tokenize_and_pack`."""
    return tokenize_and_pack(read_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base rule counts and whether it passes the quality filter."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = assess_document_quality(read_table(spark, data_dir))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum.

    If `output_dir` is omitted, the files are temporary and last until the application ends.
    """
    output_dir = output_dir or Scratch(spark).path
    write_token_files(read_table(spark, data_dir), output_dir)
    tokenized = read_token_files(spark, output_dir)
    return tokenized.selectExpr(
        "doc_id", "start", "length AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's base PII spans, plus its full span list."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return find_pii(read_table(spark, data_dir)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_DETECTORS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbors of every 100th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector(F.col("embedding")).alias("vector")
    )
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
