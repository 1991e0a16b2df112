"""Write token ids as entropy-coded files, and read them back.

A token directory holds two Parquet tables. Parquet is only the container: it lets Spark commit the
files on any file system, and split them among readers.

    blocks/       whole documents in ascending `doc_id` order, across files sorted by name.
                  Per block: `start` (global token offset), `doc_ids`, `lengths`, and the fields of
                  `rans.EncodedBlock`
    frequencies/  `token` and `frequency`: the frequency table shared by all blocks, written last
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from funnelhouse.llm.rans import EncodedBlock, RansCoder, normalize_counts
from funnelhouse.llm.runtime import Batches, map_batches, store, write_table
from funnelhouse.llm.tokenizing import narrowest_id_type, tokenize
from funnelhouse.operators.ordered import OrderedGroups, sum_before
from funnelhouse.scratch import Scratch

_FREQUENCY_SCHEMA = "token long, frequency long"
_BLOCK_SCHEMA = (
    "start long, doc_ids array<long>, lengths array<long>,"
    " symbol_count long, lanes long, checkpoints binary, words binary, crc32 long"
)
_SORT_COLUMNS = ["doc_id", "content", "arrival"]


def _collect_token_array(df: DataFrame) -> np.ndarray:
    """Collect (token, value) rows into a dense array, whose size is bounded by the vocabulary."""
    tokens, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(tokens.max(initial=-1) + 1, np.int64)
    dense[tokens] = values
    return dense


def _count_tokens(batches: Batches, id_type: np.dtype) -> Batches:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        new_counts = np.bincount(
            get_bytes_and_offsets(batch["ids"])[0].view(id_type), minlength=len(counts)
        )
        new_counts[: len(counts)] += counts
        counts = new_counts
    yield pa.record_batch(
        {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _sort_with_offsets(tokenized_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Sort the documents and add each one's global token offset as `start`.

    Offsets are computed without the `ids` column, then merged with it in one range shuffle.
    """
    ordered = OrderedGroups.of(
        tokenized_df.select(*_SORT_COLUMNS, "length"), [], _SORT_COLUMNS, scratch
    )
    offsets_df = store(
        ordered.with_running(start=sum_before("length")).rows.drop("length"), scratch
    )
    sort_order = list(map(F.asc_nulls_last, _SORT_COLUMNS))
    return (
        tokenized_df.select(*_SORT_COLUMNS, "ids")
        .unionByName(offsets_df, allowMissingColumns=True)
        .repartitionByRange(*sort_order)
        .groupBy(*_SORT_COLUMNS)
        .agg(
            *(F.first(name, ignorenulls=True).alias(name) for name in ("start", "ids"))
        )
        .sortWithinPartitions(*sort_order)
    )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize the documents with `tokenize` and write the ids to a new token directory.

    Blocks hold about `block_tokens` ids and end on a document boundary. Rows with the same
    `doc_id` are all written, ordered by a hash of their ids, and a null `doc_id` sorts last.
    Empty input produces a directory with no blocks.
    """
    spark = documents.sparkSession
    id_type = narrowest_id_type(tokenizer_file)
    with Scratch(spark) as scratch:
        tokenized_df = tokenize(documents, tokenizer_file, id_type=id_type).withColumns(
            {"content": F.xxhash64("ids"), "arrival": F.monotonically_increasing_id()}
        )
        tokenized_df = store(tokenized_df, scratch)
        count_tokens = partial(_count_tokens, id_type=id_type)
        counts_df = map_batches(
            tokenized_df.select("ids"), count_tokens, "token long, count long"
        )
        frequencies = normalize_counts(
            _collect_token_array(counts_df.groupBy("token").sum("count"))
        )

        def encode_blocks(batches: Batches) -> Batches:
            coder = RansCoder(frequencies)
            for batch in rebatch_by_bytes(
                batches, "ids", block_tokens * id_type.itemsize
            ):
                data, offsets = get_bytes_and_offsets(batch["ids"])
                header = {
                    "start": batch["start"][:1],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [np.diff(offsets) // id_type.itemsize],
                }
                block = coder.encode(data.view(id_type))
                yield pa.record_batch(
                    header | {k: [v] for k, v in block._asdict().items()}
                )

        sorted_df = _sort_with_offsets(tokenized_df, scratch).select(
            "doc_id", "start", "ids"
        )
        write_table(
            map_batches(sorted_df, encode_blocks, _BLOCK_SCHEMA),
            f"{path}/blocks",
            "uncompressed",
        )
    frequency_table = pa.table(
        {"token": np.arange(len(frequencies)), "frequency": frequencies}
    )
    write_table(
        spark.createDataFrame(frequency_table).coalesce(1), f"{path}/frequencies"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `length` and `ids`.

    Blocks are decoded in parallel, without a shuffle. A corrupt block fails the read.
    """
    frequencies = _collect_token_array(
        spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{path}/frequencies")
    )

    def decode_blocks(batches: Batches) -> Batches:
        coder = RansCoder(frequencies)
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = coder.decode(
                EncodedBlock(*(row[name] for name in EncodedBlock._fields))
            )
            offsets = lengths_to_offsets(row["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": row["start"] + offsets[:-1],
                    "length": np.diff(offsets),
                    "ids": binary_array(ids, offsets),
                }
            )

    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    return map_batches(
        blocks_df, decode_blocks, "doc_id long, start long, length long, ids binary"
    )
