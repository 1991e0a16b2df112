"""NumPy views of Arrow batches of texts, for use inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTE = 0x20
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive items starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places at which any of the columns differs from the place before."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of integers: the finishing step of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def get_bytes_and_offsets(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column without nulls, and the offsets of its values."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The slices of `data` between consecutive `offsets`, as a binary column."""
    item_bytes = data.itemsize * int(np.prod(data.shape[1:]))
    borders = pa.py_buffer(offsets.astype(np.int64) * item_bytes)
    buffers = [None, borders, pa.py_buffer(np.ascontiguousarray(data).reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that end with the row at which `column` reaches `size` bytes."""
    held, room = [], size
    for batch in batches:
        ends = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 1)
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, ends[start] + room)), len(batch))
            held.append(batch.slice(start, stop - start))
            room -= ends[stop] - ends[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], size
    if held:
        yield pa.concat_batches(held)


class Words(NamedTuple):
    """The words of several texts. A word is a run of anything but ASCII white space."""

    data: np.ndarray  # all words, each followed by one space
    offsets: np.ndarray  # of the words in `data`
    firsts: np.ndarray  # of the texts in the words

    @classmethod
    def of(cls, texts: pa.Array, lower_ascii: bool = False) -> "Words":
        raw, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast("binary"), b"", b" ")
        )
        table = _WHITESPACE_TO_SPACE.lower() if lower_ascii else _WHITESPACE_TO_SPACE
        raw = np.frombuffer(raw.tobytes().translate(table), np.uint8)
        is_kept = raw != SPACE_BYTE
        word_ends = np.flatnonzero(is_kept[:-1] & ~is_kept[1:]) + 1
        is_kept[word_ends] = True
        data = raw[is_kept]
        offsets = np.concatenate(([0], np.flatnonzero(data == SPACE_BYTE) + 1))
        return cls(data, offsets, np.searchsorted(word_ends, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's place among the distinct words, and those, each with its trailing space."""
        words = binary_array(self.data, self.offsets).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary
