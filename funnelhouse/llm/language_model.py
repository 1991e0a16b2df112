"""Score texts with a corpus-wide trigram model stored as sharded Elias-Fano tries.

The model is never pruned or broadcast. Training shuffles each document chunk's distinct trigrams to
their shards. Scoring shuffles them again and looks up four bytes per trigram. Tokens are
ASCII-lowercased words followed by an end-of-text token; a null text has only the end-of-text token.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    find_run_starts,
)
from funnelhouse.llm.ngram_shards import (
    Sharding,
    Smoothing,
    query_shard,
    build_shard,
    distinct_by_shard,
    compute_split_context_codes,
    extract_centered_trigrams,
)
from funnelhouse.llm.ngram_trie import NOT_FOUND, Trie, dequantize
from funnelhouse.llm.runtime import Batches, map_batches, store, write_table
from funnelhouse.llm.vocabulary import (
    WordCounts,
    build_vocabulary,
    min_byte_width,
    encode_chunks,
    chunk_documents,
    pack_numbers,
    get_document_values,
    unpack_token_ids,
    unpack_numbers,
)
from funnelhouse.scratch import Scratch

_UNIGRAM_PSEUDOCOUNT = 0.1
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


class PartitionSizes(NamedTuple):
    """Partitioning settings that bound memory and disk usage without affecting scores."""

    chunk_bytes: int = 5 << 20
    shard_tokens: int = 1 << 19
    # Number of passes used to query the shards. Each pass frees its shuffle files.
    waves: int = 3


def _iter_single_row_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _collect_sorted_columns(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().sort_by(df.columns[0]).columns]


def _training_trigrams(chunk: pa.RecordBatch) -> np.ndarray:
    lengths = get_document_values(chunk, "lengths")
    train_mask = np.repeat(~get_document_values(chunk, "held_out"), lengths)
    return extract_centered_trigrams(unpack_token_ids(chunk), lengths).compress(
        train_mask, axis=1
    )


def _build_shard_batch(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack the columns into one row per shard. The inputs must be sorted by shard."""
    offsets = np.append(find_run_starts(shards), len(shards))
    packed_columns = {
        name: binary_array(values, offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shards[offsets[:-1]].astype(np.int64)} | packed_columns
    )


def _pack_trigrams(trigrams: np.ndarray, sharding: Sharding) -> np.ndarray:
    return pack_numbers(trigrams.T, min_byte_width(sharding.words.unknown_id))


def _unpack_trigrams(data: np.ndarray, sharding: Sharding) -> np.ndarray:
    return unpack_numbers(data, min_byte_width(sharding.words.unknown_id), fields=3)


def _plan_shards(
    encoded: DataFrame, word_counts: WordCounts, shard_tokens: int
) -> Sharding:
    """Plan the sharding. At most two words and two bigrams per shard are hot enough to split."""
    empty = np.zeros(0, np.int64)
    plan = Sharding(
        word_counts,
        word_counts.total // shard_tokens + 1,
        shard_tokens // 2,
        empty,
        empty,
    )

    def count_bigrams(batches: Batches) -> Batches:
        for chunk in _iter_single_row_batches(batches):
            keys = plan.keys_of_pairs(*_training_trigrams(chunk)[:2])
            yield pa.record_batch(
                list(np.unique_counts(keys[keys != NOT_FOUND])), ["key", "count"]
            )

    counts = map_batches(encoded, count_bigrams, "key long, count long").groupBy("key")
    hot_bigrams = counts.agg(F.sum("count").alias("count")).where(
        F.col("count") > plan.limit
    )
    return Sharding(*plan[:3], *_collect_sorted_columns(hot_bigrams))


def _build_tries(
    encoded: DataFrame, sharding: Sharding, smoothing: Smoothing
) -> DataFrame:
    def count_trigrams(batches: Batches) -> Batches:
        for chunk in _iter_single_row_batches(batches):
            trigrams = _training_trigrams(chunk)
            trigrams, shards, inverse = distinct_by_shard(
                trigrams, sharding.shards_of(trigrams)
            )
            counts = np.bincount(inverse).astype("<u4")
            yield _build_shard_batch(
                shards, trigrams=_pack_trigrams(trigrams, sharding), counts=counts
            )

    def build_shard_trie(group: pa.Table) -> pa.Table:
        trigrams = _unpack_trigrams(
            get_bytes_and_offsets(group["trigrams"])[0], sharding
        )
        counts = get_bytes_and_offsets(group["counts"])[0].view("<u4")
        trie_bytes, slots, children = build_shard(trigrams, counts, sharding, smoothing)
        columns = {"image": [trie_bytes], "slots": [slots], "children": [children]}
        return pa.table({"shard": group["shard"][:1]} | columns)

    schema = "shard long, image binary, slots array<long>, children array<long>"
    partial_counts = map_batches(
        encoded, count_trigrams, "shard long, trigrams binary, counts binary"
    )
    return partial_counts.groupBy("shard").applyInArrow(build_shard_trie, schema)


def _sum_scores(
    chunk: pa.Table, lookup_results: pa.Table, sharding: Sharding
) -> pa.Table:
    token_ids = unpack_token_ids(chunk)
    lengths = get_document_values(chunk, "lengths")
    word_counts = sharding.words
    trigrams = extract_centered_trigrams(token_ids, lengths)
    _, _, inverse = distinct_by_shard(trigrams, sharding.shards_of(trigrams))
    codes = (
        get_bytes_and_offsets(lookup_results.sort_by("shard")["codes"])[0]
        .reshape(-1, 4)
        .take(inverse, axis=0)
    )
    doc_starts = lengths_to_offsets(lengths)[:-1]
    counts = word_counts.of_ids(token_ids)

    alpha = _UNIGRAM_PSEUDOCOUNT
    unigram_probs = (counts + alpha) / (
        word_counts.total + alpha * (word_counts.unknown_id + 1)
    )
    bigram_probs = dequantize(codes[:, 1]) + dequantize(codes[:, 0]) * unigram_probs
    # Every token except a document's first ends the trigram centered on the previous token.
    prev_codes = np.roll(codes, 1, axis=0)
    trigram_probs = (
        dequantize(prev_codes[:, 3]) + dequantize(prev_codes[:, 2]) * bigram_probs
    )
    trigram_probs[doc_starts] = bigram_probs[doc_starts]
    # Quantization error can push a probability slightly above 1.
    trigram_probs = trigram_probs.clip(max=1)
    return pa.table(
        {
            "doc_id": chunk["doc_ids"][0].values,
            "held_out": chunk["held_out"][0].values,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(lengths), word_counts.total),
            "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(np.log10(trigram_probs), doc_starts),
        }
    )


class LanguageModel(NamedTuple):
    """A trained model: vocabulary and trie tables, plus small metadata sent to every task."""

    vocabulary: DataFrame
    tries: DataFrame
    sharding: Sharding
    codes_by_slot: np.ndarray

    def score(
        self, documents: DataFrame, sizes: PartitionSizes = PartitionSizes()
    ) -> DataFrame:
        """Score new documents, marking all as held out. See `train_and_score` for the schema."""
        with Scratch(documents.sparkSession) as scratch:
            chunks = chunk_documents(documents, F.lit(True), sizes.chunk_bytes, scratch)
            encoded = store(
                encode_chunks(chunks, self.vocabulary, self.sharding.words.unknown_id)
            )
        return _score_chunks(self, encoded, sizes.waves)

    def save(self, path: str) -> None:
        """Write the model to a new directory so that it outlives the Spark application."""
        write_table(self.vocabulary, f"{path}/vocabulary")
        write_table(self.tries, f"{path}/tries")
        metadata = self.sharding._asdict() | {
            "codes_by_slot": self.codes_by_slot.tobytes()
        }
        row = pa.table(
            {name: [value] for name, value in metadata.items() if name != "words"}
        )
        write_table(self.tries.sparkSession.createDataFrame(row), f"{path}/sharding")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        vocabulary, tries = (
            spark.read.parquet(f"{path}/{t}") for t in ("vocabulary", "tries")
        )
        shard_count, limit, *hot_bigrams, codes = spark.read.parquet(
            f"{path}/sharding"
        ).first()
        sharding = Sharding(
            WordCounts.of(vocabulary),
            shard_count,
            limit,
            *np.array(hot_bigrams, np.int64),
        )
        return cls(
            vocabulary, tries, sharding, np.frombuffer(codes, np.uint8).reshape(-1, 2)
        )


def _query_shards_for_wave(
    model: LanguageModel, encoded: DataFrame, wave: int, num_waves: int
) -> DataFrame:
    """Look up the `codes` of the distinct trigrams for each `chunk` and `shard` in one wave."""
    _, tries, sharding, codes_by_slot = model

    def build_queries(batches: Batches) -> Batches:
        for chunk in _iter_single_row_batches(batches):
            trigrams = extract_centered_trigrams(
                unpack_token_ids(chunk), get_document_values(chunk, "lengths")
            )
            shards = sharding.shards_of(trigrams)
            wave_indices = np.flatnonzero(shards % num_waves == wave)
            trigrams, shards, _ = distinct_by_shard(
                trigrams.take(wave_indices, axis=1), shards.take(wave_indices)
            )
            batch = _build_shard_batch(
                shards, trigrams=_pack_trigrams(trigrams, sharding)
            )
            yield batch.append_column("chunk", pa.repeat(chunk["chunk"][0], len(batch)))

    def lookup_codes(shard_queries: pa.Table, shard: pa.Table) -> pa.Table:
        data, offsets = get_bytes_and_offsets(shard_queries["trigrams"])
        trie = Trie.of_bytes(shard["image"][0].as_py()) if len(shard) else None
        codes = query_shard(
            trie, _unpack_trigrams(data, sharding), sharding, codes_by_slot
        )
        codes = binary_array(
            codes, offsets // (3 * min_byte_width(sharding.words.unknown_id))
        )
        return shard_queries.drop_columns("trigrams").append_column("codes", codes)

    queries = map_batches(
        encoded, build_queries, "shard long, trigrams binary, chunk long"
    )
    wave_tries = tries.where(F.col("shard") % num_waves == wave)
    cogrouped = queries.groupBy("shard").cogroup(wave_tries.groupBy("shard"))
    return cogrouped.applyInArrow(lookup_codes, "shard long, chunk long, codes binary")


def _score_chunks(
    model: LanguageModel, encoded: DataFrame, num_waves: int
) -> DataFrame:
    sharding, num_waves = model.sharding, min(num_waves, model.sharding.shard_count)
    lookup_results = (
        store(_query_shards_for_wave(model, encoded, wave, num_waves))
        for wave in range(num_waves)
    )
    lookup_results = reduce(lambda acc, df: acc.unionByName(df), lookup_results)
    cogrouped = encoded.groupBy("chunk").cogroup(lookup_results.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda chunk, codes: _sum_scores(chunk, codes, sharding), _SCORES_SCHEMA
    )


def _train(
    documents: DataFrame, held_out: Column, smoothing: Smoothing, sizes: PartitionSizes
) -> tuple[LanguageModel, DataFrame]:
    """Train the model and return it along with all documents as encoded chunks."""
    with Scratch(documents.sparkSession) as scratch:
        chunks = chunk_documents(documents, held_out, sizes.chunk_bytes, scratch)
        vocabulary = build_vocabulary(chunks)
        word_counts = WordCounts.of(vocabulary)
        encoded = store(encode_chunks(chunks, vocabulary, word_counts.unknown_id))
    sharding = _plan_shards(encoded, word_counts, sizes.shard_tokens)
    tries = store(_build_tries(encoded, sharding, smoothing))
    child_counts = tries.selectExpr("inline(arrays_zip(slots, children))").groupBy(
        "slots"
    )
    codes = compute_split_context_codes(
        *_collect_sorted_columns(child_counts.sum("children")), sharding, smoothing
    )
    return (
        LanguageModel(vocabulary, tries.select("shard", "image"), sharding, codes),
        encoded,
    )


def train_model(
    documents: DataFrame,
    smoothing: Smoothing = Smoothing(),
    sizes: PartitionSizes = PartitionSizes(),
) -> LanguageModel:
    """Train a model on all documents. Rows are not deduplicated."""
    return _train(documents, F.lit(False), smoothing, sizes)[0]


def train_and_score(
    documents: DataFrame,
    held_out: Column,
    smoothing: Smoothing = Smoothing(),
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score every row.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (unigram log10 probability with add-0.1 smoothing) and `score` (trigram log10
    probability) for each row. Duplicate rows are counted and scored individually. Both scores are
    0 if there are no training rows. Empty input returns no rows.
    """
    model, encoded = _train(documents, held_out, smoothing, sizes)
    return _score_chunks(model, encoded, sizes.waves)
