"""Remove passages duplicated from earlier documents, using suffix automata of reference shards.

A *window* is a word n-gram of the minimum match length. Streaming every document through every
shard's automaton would take quadratic time, so each window is routed to only one shard:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length n-grams. Equal windows
   have equal anchors, and adjacent windows usually share one.
2. An anchor found in several documents is assigned to the shard of the earliest one, its *owner*.
   Adjacent windows routed to the same shard are shuffled together as a *segment*.
3. A shard's automaton is seeded with the owner's segments. The other documents stream through it in
   order. Their maximal matches are removed, and their unseen windows are added to it.
4. A large shard is split into slices, and the owner's segments are replicated to all of them. A
   window unseen in one slice may occur in another, so a second pass reshards those windows by hash.

Hashes are used only for routing. The automata compare the actual words, so hash collisions do not
affect results.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from funnelhouse.llm.batches import (
    Words,
    concat_ranges,
    rebatch_by_bytes,
    find_run_starts,
    splitmix64_hash,
)
from funnelhouse.llm.expressions import text_or_empty
from funnelhouse.llm.runtime import Batches, map_batches, store
from funnelhouse.llm.suffix_automaton import SuffixAutomaton
from funnelhouse.scratch import Scratch

_BATCH_BYTES = 2 << 20
_ROWS_PER_BATCH = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHARD_KEY = ["owner", "part"]
_SEGMENT_SCHEMA = (
    "owner long, part long, doc_id long, content long, start long, words binary"
)
_MATCH_SCHEMA = "doc_id long, content long, start long, stop long, new_window binary"


def _to_record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    types = {"long": pa.int64(), "binary": pa.binary()}
    columns = (
        pa.array([row[i] for row in rows], types[dtype])
        for i, (_, dtype) in enumerate(fields)
    )
    return pa.record_batch(list(columns), [name for name, _ in fields])


def _anchored_windows(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, starting word position within that text, and anchor."""
    word_ids, vocabulary = words.encoded()
    vocabulary = vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[word_ids]
    word_hashes = np.append(word_hashes, np.zeros(window, np.uint64))
    ngram_size = (window + 1) // 2
    ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes = (
            ngram_hashes * _HASH_MULTIPLIER + word_hashes[shift:][: len(ngram_hashes)]
        )
    ngram_hashes = splitmix64_hash(ngram_hashes).view(np.int64)
    anchors = ngram_hashes[: len(word_ids)]
    for shift in range(1, window - ngram_size + 1):
        anchors = np.minimum(anchors, ngram_hashes[shift:][: len(word_ids)])

    counts = np.maximum(words.counts - window + 1, 0)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts = concat_ranges(np.zeros_like(counts), counts)
    return text_indices, starts, anchors[words.firsts[text_indices] + starts]


def _find_shared_anchors(
    texts_df: DataFrame, window: int, shard_words: int, scratch: Scratch
) -> DataFrame:
    """Return, per `doc_id`, the shard `routes` of the anchors it shares with other documents."""

    def extract_anchors(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            text_indices, starts, anchors = _anchored_windows(
                Words.of(batch["text"]), window
            )
            run_starts = find_run_starts(text_indices, anchors)
            yield pa.record_batch(
                {
                    "anchor": anchors[run_starts],
                    "doc_id": batch["doc_id"].take(text_indices[run_starts]),
                    "part": starts[run_starts] // shard_words,
                }
            )

    with Scratch(texts_df.sparkSession) as inner_scratch:
        schema = "anchor long, doc_id long, part long"
        anchors_df = store(
            map_batches(texts_df.drop("content"), extract_anchors, schema),
            inner_scratch,
        )
        shared_df = (
            anchors_df.groupBy("anchor")
            .agg(
                *map(
                    F.expr,
                    (
                        "min(doc_id) AS owner",
                        "min(part) AS part",
                        "max(doc_id) AS last",
                    ),
                )
            )
            .where("owner < last")
        )
        routed_df = anchors_df.drop("part").join(
            store(shared_df.drop("last"), inner_scratch), "anchor"
        )
        routed_df = store(routed_df, inner_scratch)
        routes = F.sort_array(F.collect_set(F.struct("anchor", *_SHARD_KEY))).alias(
            "routes"
        )
        return store(routed_df.groupBy("doc_id").agg(routes), scratch)


def _extract_segments(batch: pa.RecordBatch, window: int) -> Iterator[tuple]:
    words = Words.of(batch["text"])
    text_indices, _, all_anchors = _anchored_windows(words, window)
    window_offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
    route_offsets = batch["routes"].offsets.to_numpy()
    route_anchors, owners, parts = (
        field.to_numpy() for field in batch["routes"].values.flatten()
    )
    doc_keys = zip(batch["doc_id"].to_pylist(), batch["content"].to_pylist())
    for row, doc_key in enumerate(doc_keys):
        anchors = all_anchors[window_offsets[row] : window_offsets[row + 1]]
        route_start, route_stop = route_offsets[row : row + 2]
        route_indices = route_start + np.searchsorted(
            route_anchors[route_start : route_stop - 1], anchors
        )
        is_shared = route_anchors[route_indices] == anchors
        route_indices[~is_shared] = route_start
        starts = find_run_starts(is_shared, owners[route_indices], parts[route_indices])
        offsets = words.offsets[words.firsts[row] :]
        for start, stop in zip(starts, np.append(starts[1:], len(anchors))):
            if is_shared[start]:
                segment = words.data[
                    offsets[start] : offsets[stop - 1 + window]
                ].tobytes()
                yield owners[route_indices[start]], parts[
                    route_indices[start]
                ], *doc_key, start, segment


def _split_large_shards(
    segments_df: DataFrame, slice_bytes: int, scratch: Scratch
) -> DataFrame:
    """Salt large shards with a `slice` column, which is null for shards that fit in one task."""
    is_reference = F.col("doc_id") == F.col("owner")
    slice_count = F.ceil(F.sum(F.length("words")) / slice_bytes).alias("slices")
    large_shards_df = (
        segments_df.where(~is_reference)
        .groupBy(_SHARD_KEY)
        .agg(slice_count)
        .where("slices > 1")
    )
    hashed_slice = F.array(F.pmod(F.xxhash64("doc_id", "start"), "slices"))
    slices = F.when(is_reference, F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(
        hashed_slice
    )
    joined_df = segments_df.join(store(large_shards_df, scratch), _SHARD_KEY, "left")
    return joined_df.withColumn("slice", F.explode_outer(slices)).drop("slices")


def _match_with_automaton(
    segments: Iterable[tuple], window: int, is_partial: bool
) -> Iterator[tuple]:
    """Match a shard's segments, given in `doc_id` order, against those of earlier documents."""
    automaton, new_passages = SuffixAutomaton(), set()
    for doc_id, doc_segments in groupby(segments, itemgetter(0)):
        while new_passages:
            automaton.add(new_passages.pop())
        for _, content_hash, start, segment in doc_segments:
            words = tuple(segment.split())
            matches = list(automaton.maximal_matches(words, window))
            yield from (
                (doc_id, content_hash, start + a, start + b, None) for a, b in matches
            )
            # Windows in the gaps between matches have not been seen before.
            gap_starts = [0, *(match_stop - window + 1 for _, match_stop in matches)]
            gap_stops = [
                *(match_start for match_start, _ in matches),
                len(words) - window + 1,
            ]
            for gap_start, gap_stop in zip(gap_starts, gap_stops):
                if gap_start < gap_stop:
                    new_passages.add(words[gap_start : gap_stop - 1 + window])
                for i in range(gap_start, gap_stop) if is_partial else ():
                    yield doc_id, content_hash, start + i, None, b" ".join(
                        words[i : i + window]
                    )


def _match_segments(segments_df: DataFrame, window: int) -> DataFrame:
    """Return matches as `start` and `stop`, and windows unseen in their slice as `new_window`."""

    def match_batches(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        output_rows = []
        for (owner, _, slice_id), slice_rows in groupby(rows, itemgetter(0, 1, 2)):
            slice_rows = (row[3:] for row in slice_rows)
            results = _match_with_automaton(
                slice_rows, window, is_partial=slice_id is not None
            )
            # The owner's windows are replicated to every slice, so they can skip the second pass.
            output_rows += (
                row for row in results if row[-1] is None or row[0] != owner
            )
            if len(output_rows) >= _ROWS_PER_BATCH:
                yield _to_record_batch(output_rows, _MATCH_SCHEMA)
                output_rows = []
        yield _to_record_batch(output_rows, _MATCH_SCHEMA)

    partition_cols = [*_SHARD_KEY, "slice"]
    sorted_df = segments_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "doc_id"
    )
    return map_batches(
        sorted_df.select(*partition_cols, "doc_id", "content", "start", "words"),
        match_batches,
        _MATCH_SCHEMA,
    )


def _find_repeated_spans(
    texts_df: DataFrame, window: int, shard_words: int
) -> DataFrame:
    def split_into_segments(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            yield _to_record_batch(
                list(_extract_segments(batch, window)), _SEGMENT_SCHEMA
            )

    with Scratch(texts_df.sparkSession) as scratch:
        routed_df = texts_df.join(
            _find_shared_anchors(texts_df, window, shard_words, scratch), "doc_id"
        )
        segments_df = store(
            map_batches(routed_df, split_into_segments, _SEGMENT_SCHEMA), scratch
        )
        slice_bytes = 8 * shard_words
        first_pass_df = store(
            _match_segments(
                _split_large_shards(segments_df, slice_bytes, scratch), window
            ),
            scratch,
        )
        new_windows_df = first_pass_df.where("new_window IS NOT NULL").selectExpr(
            "*", "new_window AS words", "xxhash64(new_window) AS owner", "0 AS part"
        )
        second_pass_df = _match_segments(
            new_windows_df.withColumn("slice", F.lit(None).cast("long")), window
        )
        matches_df = first_pass_df.where("new_window IS NULL").unionByName(
            second_pass_df
        )
        spans = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
        return store(matches_df.groupBy("doc_id", "content").agg(spans))


def _remove_spans(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        words = Words.of(batch["text"])
        data, cleaned_texts, removed_spans = words.data.tobytes(), [], []
        for row, spans in enumerate(batch["spans"].to_pylist()):
            merged = []
            for span in spans or ():
                if merged and span["start"] <= merged[-1]["stop"]:
                    merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
                else:
                    merged.append(span)
            boundaries = [
                0,
                *(position for span in merged for position in span.values()),
                -1,
            ]
            byte_offsets = words.offsets[words.firsts[row] : words.firsts[row + 1] + 1][
                boundaries
            ]
            cleaned_texts.append(
                b"".join(data[a:b] for a, b in byte_offsets.reshape(-1, 2))[:-1]
            )
            removed_spans.append(merged)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "removed": pa.array(removed_spans, batch["spans"].type),
                "text": pa.array(cleaned_texts, pa.binary()),
            }
        )


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, shard_words: int = 50_000
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_removed`, `removed` word spans and cleaned `text`.

    A word is removed if it is part of a sequence of `window` words that also occurs in an input
    document with a smaller `doc_id`. The remaining words are joined with single spaces. Null text
    is treated as empty. Passages are not deduplicated within a document or between rows with the
    same `doc_id`. Rows with a null `doc_id` are returned but excluded from matching. Empty input
    returns no rows.

    `shard_words` is the approximate automaton size. It bounds memory and does not affect results.
    """
    if window < 1 or shard_words < 1:
        raise ValueError("window and shard_words must be positive")
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("content"),
        text_or_empty().cast("binary").alias("text"),
    )
    spans_df = _find_repeated_spans(
        texts_df.where("doc_id IS NOT NULL"), window, shard_words
    )
    joined_df = texts_df.join(spans_df, ["doc_id", "content"], "left").drop("content")
    schema = "doc_id long, n_words long, removed array<struct<start:long,stop:long>>, text binary"
    return map_batches(joined_df, _remove_spans, schema).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(removed, 0L, (words, span) -> words + span.stop - span.start) AS n_removed",
        "removed",
        "string(text) AS text",
    )
