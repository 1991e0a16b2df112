"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from funnelhouse.llm.batches import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
)
from funnelhouse.llm.expressions import row_key, text_or_empty
from funnelhouse.llm.hamming_trie import find_spanning_edges
from funnelhouse.llm.runtime import Batches, map_batches, store, unique_column_name
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.lookups import add_lookup_columns
from funnelhouse.scratch import Scratch

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TASK_SIZE = 200_000
_HASH_SEED = 42
_BATCH_BYTES = 1 << 20


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(texts, lower_ascii=True)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    start_indices = concat_ranges(words.firsts[:-1], shingle_counts)
    end_offsets = words.offsets[start_indices + np.repeat(widths, shingle_counts)] - 1
    spans = map(slice, words.offsets[start_indices].tolist(), end_offsets.tolist())
    shingles = map(words.data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(start_indices)
    )

    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    doc_ranges = pairwise(lengths_to_offsets(shingle_counts).tolist())
    bit_counts = np.array(
        [bits[start:stop].sum(axis=0, dtype=np.int32) for start, stop in doc_ranges]
    )
    return np.packbits(bit_counts > shingle_counts[:, None] // 2).view("<i8")


def _with_components(
    documents: DataFrame, shingle_words: int, max_distance: int, task_size: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component` (a representative fingerprint)."""

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            fingerprints = _compute_fingerprints(batch["text"], shingle_words)
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})

    texts_df = documents.select(
        row_key("text").alias("key"), text_or_empty().alias("text")
    )
    schema = f"key {texts_df.schema['key'].dataType.simpleString()}, fingerprint long"
    with Scratch(documents.sparkSession) as scratch:
        fingerprints_df = store(
            map_batches(texts_df, fingerprint_batches, schema), scratch
        )
        distinct_df = store(fingerprints_df.select("fingerprint").distinct(), scratch)
        edges_df = find_spanning_edges(distinct_df, max_distance, task_size, scratch)
        labels_df = connected_components(edges_df, scratch)
        labelled_df = add_lookup_columns(
            fingerprints_df, "fingerprint", labels_df, component="component"
        )
        return store(
            labelled_df.withColumn("component", F.coalesce("component", "fingerprint"))
        )


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    task_size: int = TASK_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its group's minimum `doc_id`).

    The fingerprint is a long holding the bitwise majority of the XXH64 hashes of the text's
    shingles, after ASCII lowercasing; a tied bit is 0. A text with fewer than `shingle_words` words
    is a single shingle. A null text or one without words has fingerprint 0. Groups are connected
    components, with an edge between fingerprints at a Hamming distance of at most `max_distance`.

    Duplicate rows are preserved. `component_id` is null only if every `doc_id` in the group is
    null. Empty input returns no rows. `task_size` bounds task memory and does not affect results.
    """
    components_df = _with_components(documents, shingle_words, max_distance, task_size)
    min_ids_df = components_df.groupBy(F.col("component").alias("id")).agg(
        F.min("key.doc_id").alias("least")
    )
    labelled_df = add_lookup_columns(
        components_df, "component", store(min_ids_df), component_id="least"
    )
    return labelled_df.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    task_size: int = TASK_SIZE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `simhash_groups` group, with all its columns.

    If several rows have the same `doc_id` and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(documents, "key")
    components_df = _with_components(documents, shingle_words, max_distance, task_size)
    canonical_keys_df = components_df.groupBy("component").agg(
        F.expr("min_by(key, (key.doc_id IS NULL, key))").alias(key_col)
    )
    # Match the key types exactly so the deduplication and the join share one shuffle of the texts.
    join_key = row_key("text").cast(canonical_keys_df.schema[key_col].dataType)
    deduplicated_df = documents.withColumn(key_col, join_key).dropDuplicates([key_col])
    return deduplicated_df.join(
        canonical_keys_df.select(key_col), key_col, "left_semi"
    ).drop(key_col)
