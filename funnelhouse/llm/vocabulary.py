"""Encode texts as word ids using a distributed vocabulary that need not fit on one machine.

Documents are grouped into *chunks* of a few megabytes. Each chunk is dictionary-encoded: it stores
its distinct words once and its texts as indices, so counts and lookups shuffle only dictionaries.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.batches import Words, rebatch_by_bytes
from funnelhouse.llm.expressions import text_or_empty
from funnelhouse.llm.runtime import Batches, map_batches, store
from funnelhouse.operators.ordered import OrderedGroups, count_before
from funnelhouse.scratch import Scratch

# End-of-text token. It cannot collide with a real word.
_END_TOKEN = pa.array([b""])
_DOCUMENTS_SCHEMA = "doc_ids array<long>, held_out array<boolean>, lengths array<long>"


def pack_numbers(numbers: np.ndarray, width: int) -> np.ndarray:
    """Return the lowest `width` bytes of each number, along a new last axis."""
    return np.ascontiguousarray(numbers, "<i8")[..., None].view(np.uint8)[..., :width]


def unpack_numbers(data: np.ndarray, width: int, fields: int = 1) -> np.ndarray:
    """Unpack records into one row per field, reading 8 bytes per number and masking to `width`."""
    padded = np.append(data, np.zeros(8 * fields, np.uint8))
    shape = (fields, len(data) // (width * fields))
    strides = (width, width * fields)
    unmasked = np.ndarray(shape, "<i8", padded, strides=strides)
    return np.bitwise_and(unmasked, (1 << 8 * width) - 1, order="C")


def min_byte_width(max_value: int) -> int:
    return max(-(-int(max_value).bit_length() // 8), 1)


def unpack_token_ids(chunk: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Unpack the `tokens` column of a chunk, passed as a single row."""
    data = np.frombuffer(chunk["tokens"][0].as_buffer(), np.uint8)
    return unpack_numbers(
        data, len(data) // int(get_document_values(chunk, "lengths").sum())
    )[0]


def get_document_values(chunk: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    return chunk[column][0].values.to_numpy(zero_copy_only=False)


def _to_list_column(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _to_binary_column(numbers: np.ndarray) -> list[bytes]:
    return [pack_numbers(numbers, min_byte_width(numbers.max())).tobytes()]


class WordCounts(NamedTuple):
    """Run-length encoded training counts for all word ids.

    Ids are frequency ranks, so ids with the same count are contiguous. N tokens have fewer than
    sqrt(2 N) distinct counts, which makes this small enough to send to every task.
    """

    stops: np.ndarray  # exclusive end id of each run
    counts: np.ndarray  # count for each run, in descending order

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "WordCounts":
        runs = vocabulary.groupBy("count").agg(F.max("id") + 1).toArrow()
        counts, stops = (
            c.to_numpy() for c in runs.sort_by([("count", "descending")]).columns
        )
        return cls(stops, counts)

    @property
    def unknown_id(self) -> int:
        """The id for out-of-vocabulary words, equal to the vocabulary size."""
        return int(self.stops.max(initial=0))

    @property
    def total(self) -> int:
        return int(np.diff(self.stops, prepend=0) @ self.counts)

    def of_ids(self, ids: np.ndarray) -> np.ndarray:
        return np.append(self.counts, 0)[np.searchsorted(self.stops, ids, side="right")]

    def ids_above(self, count: int) -> int:
        """Return how many words occur more than `count` times. These have the lowest ids."""
        return int(self.stops[self.counts > count].max(initial=0))


def chunk_documents(
    documents: DataFrame, held_out: Column, chunk_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return one row per `chunk` with its `tokens`, distinct `words` and training `counts`."""

    def build_chunks(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", chunk_bytes):
            words = Words.of(batch["text"], lower_ascii=True)
            indices, dictionary = words.encoded()
            indices = np.insert(indices, words.firsts[1:], len(dictionary))
            lengths = words.counts + 1
            train_mask = np.repeat(
                ~batch["held_out"].to_numpy(zero_copy_only=False), lengths
            )
            yield pa.record_batch(
                {
                    "doc_ids": _to_list_column(batch["doc_id"]),
                    "held_out": _to_list_column(batch["held_out"]),
                    "lengths": _to_list_column(lengths),
                    "tokens": _to_binary_column(indices),
                    "words": _to_list_column(
                        pa.concat_arrays([dictionary, _END_TOKEN])
                    ),
                    "counts": _to_list_column(
                        np.bincount(indices[train_mask], minlength=len(dictionary) + 1)
                    ),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    schema = (
        f"{_DOCUMENTS_SCHEMA}, tokens binary, words array<binary>, counts array<long>"
    )
    chunks = map_batches(texts, build_chunks, schema)
    return store(chunks.withColumn("chunk", F.monotonically_increasing_id()), scratch)


def build_vocabulary(chunks: DataFrame) -> DataFrame:
    """Return each training `word` with its `count` and its rank by descending count as `id`."""
    counts = (
        chunks.selectExpr("inline(arrays_zip(words, counts)) AS (word, count)")
        .where("count > 0")
        .groupBy("word")
        .agg((-F.sum("count")).alias("rarity"))
    )
    with Scratch(chunks.sparkSession) as scratch:
        ordered = OrderedGroups.of(
            store(counts, scratch), [], ["rarity", "word"], scratch
        )
        ranked = ordered.with_running(id=count_before()).rows
        return store(ranked.selectExpr("word", "id", "-rarity AS count"))


def encode_chunks(
    chunks: DataFrame, vocabulary: DataFrame, unknown_id: int
) -> DataFrame:
    """Map each chunk's `tokens` to vocabulary ids and drop its local dictionary."""

    def encode(chunk: pa.Table, id_mapping: pa.Table) -> pa.Table:
        indices = unpack_token_ids(chunk)
        ids = np.full(indices.max() + 1, unknown_id)
        ids[id_mapping["place"].to_numpy()] = id_mapping["id"].to_numpy()
        return chunk.drop_columns("tokens").append_column(
            "tokens", [_to_binary_column(ids[indices])]
        )

    chunk_words = chunks.selectExpr(
        "chunk AS of_chunk", "posexplode(words) AS (place, word)"
    )
    id_mapping = chunk_words.join(vocabulary.hint("shuffle_hash"), "word").select(
        "of_chunk", "place", "id"
    )
    return (
        chunks.drop("words", "counts")
        .groupBy("chunk")
        .cogroup(id_mapping.groupBy("of_chunk"))
        .applyInArrow(encode, f"{_DOCUMENTS_SCHEMA}, chunk long, tokens binary")
    )
