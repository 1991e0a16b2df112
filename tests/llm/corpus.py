"""Small test corpora. All texts are synthetic."""

import os
import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """key content rank spans words copy shuffle_key poisson of_source fingerprint component
length ids point group row start count held_out""".split()

_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)
_SYLLABLES = "an be co du el fa gi ho in ju ka lo mé nu or pi ra st ti ün".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, word_count: int) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build edge cases: null, empty, blank, non-ASCII and long texts, duplicates and null ids."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "ÉA b C\x1fd \U0001f600 漢字 \x00",
        generate_text(7001, 30_000),
    ]
    rows = [(first_id + offset, text) for offset, text in enumerate(texts)]
    duplicate_rows = [(first_id + 10, generate_text(7002, 40))] * 2
    return [
        *rows,
        *duplicate_rows,
        (first_id + 10, generate_text(7003, 40)),
        (None, generate_text(7002, 40)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text[, lang[, source]]) rows, adding `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    documents_df = spark.createDataFrame(table).coalesce(3)
    documents_df = documents_df.withColumn("n_chars", F.length("text").cast("long"))
    return documents_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], F.lit("extra"))
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return list(zip(*df.select(*columns).toArrow().to_pydict().values()))


def encode_texts(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
