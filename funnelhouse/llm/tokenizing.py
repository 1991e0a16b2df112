"""Convert text to token ids with a byte-level BPE tokenizer from the `tokenizers` library."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from funnelhouse.errors import MissingSettingError
from funnelhouse.llm.batches import (
    SPACE_BYTE,
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
)
from funnelhouse.llm.expressions import text_or_empty
from funnelhouse.llm.runtime import Batches, map_batches

END_ID = 0
ID_TYPE = np.dtype("<u4")
_DEFAULT_FILE = "byte_bpe_50k.json"
_BATCH_BYTES = 2 << 20
_MAX_CACHED_FRAGMENTS = 1_000_000
_MAX_CACHED_IDS = 8_000_000
_FRAGMENTS_PER_CALL = 128

_BYTES = np.arange(256)
_IS_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MAY_BEGIN_MULTIBYTE_SPACE = np.isin(_BYTES, [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def _ends_with_non_whitespace(data: np.ndarray, end_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets whose preceding character is definitely not whitespace."""
    last_byte = data.take(end_offsets - 1)
    prev_byte = data.take(end_offsets - 2, mode="clip")
    return (last_byte > SPACE_BYTE) & (
        (last_byte < 0x80) | ~_MAY_BEGIN_MULTIBYTE_SPACE.take(prev_byte)
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark offsets no token can span: between a word and a space, newline, comma or period."""
    is_split_point = np.zeros(len(data) + 1, bool)
    whitespace_offsets = np.flatnonzero((data == SPACE_BYTE) | (data == ord("\n")))
    is_split_point[whitespace_offsets] = _ends_with_non_whitespace(
        data, whitespace_offsets
    )
    punctuation_offsets = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_split_point[punctuation_offsets] = _IS_LETTER.take(
        data.take(punctuation_offsets - 1)
    )
    return is_split_point


def _read_tokenizer(path: str | None) -> Tokenizer:
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingSettingError("name a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    may_span_splits = any(
        token.rstrip or token.single_word or set(token.content) & set(" \n,.")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer
        or may_span_splits
    ):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def narrowest_id_type(tokenizer_file: str | None = None) -> np.dtype:
    """Return the smallest unsigned integer dtype that fits all of the tokenizer's ids."""
    max_id = max(_read_tokenizer(tokenizer_file).get_vocab().values())
    return np.min_scalar_type(max_id).newbyteorder("<")


class _CachingEncoder:
    """Produces the same ids as the tokenizer, caching fragments to avoid re-encoding them."""

    def __init__(self, tokenizer_json: str, id_type: np.dtype):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._id_type = id_type
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._offsets = np.empty(0, self._id_type), np.zeros(1, np.int64)

    def _learn(self, fragments: pa.Array) -> None:
        """Encode and cache new fragments, concatenating them at safe split points to save calls."""
        data, offsets = get_bytes_and_offsets(fragments)
        starts = offsets[:-1]
        joins_previous = _find_safe_split_points(data).take(starts)
        joins_previous[::_FRAGMENTS_PER_CALL] = False
        strings = binary_array(data, np.append(starts[~joins_previous], len(data)))
        ids = []
        for string in strings.cast(pa.string()).to_pylist():
            ids += self._tokenizer.encode_batch_fast(
                [string], add_special_tokens=False
            )[0].ids
        ids = np.array(ids, self._id_type)
        stops = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._offsets = np.concatenate((self._offsets, len(self._ids) + stops))
        self._ids = np.concatenate((self._ids, ids))
        self._known = pa.concat_arrays([self._known, fragments])

    def _places_of(self, unique_fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each unique fragment, encoding and caching any misses."""
        # `index_in` builds its hash table from the second argument, so the smaller array goes there.
        matches = pc.index_in(self._known, unique_fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            self._learn(unique_fragments.take(misses))
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if len(self._known) > _MAX_CACHED_FRAGMENTS or len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        data, text_offsets = get_bytes_and_offsets(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        fragments = binary_array(data, split_points).dictionary_encode()
        cache_indices = self._places_of(fragments.dictionary)
        starts = self._offsets[cache_indices]
        indices = fragments.indices.to_numpy()
        lengths = (self._offsets[cache_indices + 1] - starts).take(indices)
        ids = self._ids.take(concat_ranges(starts.take(indices), lengths))
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(split_points, text_offsets)],
        )


def tokenize(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    piece_tokens: int | None = None,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Tokenize each row into `doc_id`, `length` and `ids` (little-endian uint32 by default).

    `END_ID` is appended to every document, so null or empty text yields only `END_ID`. If
    `piece_tokens` is set, longer documents are split into chunks of that length; the first chunk
    may be shorter. `piece` is the 0-based chunk index and `start` its token offset in the document.

    `tokenizer_file` only needs to exist on the driver. It defaults to the byte-level vocabulary
    in the directory given by the TOKENIZER_DIR environment variable.
    """
    # The tokenizer is safe to broadcast because its size does not depend on the corpus.
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(_read_tokenizer(tokenizer_file).to_str())

    def tokenize_batches(batches: Batches) -> Batches:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            encoder = encoder or _CachingEncoder(tokenizer_broadcast.value, id_type)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], END_ID)
            doc_lengths = np.diff(offsets) + 1
            max_length = piece_tokens or doc_lengths.max()
            piece_counts = -(-doc_lengths // max_length)
            rows = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(doc_lengths), piece_counts)
            stops = (
                doc_lengths[rows]
                - (piece_counts[rows] - 1 - piece_indices) * max_length
            )
            lengths = np.minimum(stops, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": stops - lengths,
                    "length": lengths,
                    "ids": binary_array(ids, lengths_to_offsets(lengths)),
                }
            )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_batches(
        texts_df,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )
