"""Elias-Fano encoding of a non-decreasing integer sequence.

The low bits of each value are bit-packed. The high bits are unary-coded: value i sets the bit at
its high part plus i. This takes about 2 + log2(max_value / count) bits per value.
"""

import numpy as np

_HEADER = np.dtype([("count", "<i8"), ("low_bits", "<i8"), ("low_bytes", "<i8")])
# A low part is read as one byte-aligned 64-bit word, so up to 7 of its bits are unusable.
_MAX_LOW_BITS = 56


def encode_sequence(values: np.ndarray) -> bytes:
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
    value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
    lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
    lows = np.packbits(lows, bitorder="little").tobytes() + bytes(8)
    highs = np.zeros((max_value >> low_bits) + count + 1, bool)
    highs[(values >> low_bits) + np.arange(count)] = True
    header = np.array((count, low_bits, len(lows)), _HEADER)
    return header.tobytes() + lows + np.packbits(highs).tobytes()


class EliasFano:
    """Vectorized, in-place reader for an encoded sequence.

    Only the select index over the high bits is built on initialization.
    """

    def __init__(self, encoded: np.ndarray):
        self._count, self._low_bits, low_bytes = np.frombuffer(encoded, _HEADER, 1)[
            0
        ].tolist()
        self._low_words = np.ndarray(
            (low_bytes - 7,), "<i8", encoded, _HEADER.itemsize, (1,)
        )
        highs = np.unpackbits(encoded[_HEADER.itemsize + low_bytes :]).view(bool)
        ones = np.flatnonzero(highs)
        zeros = np.flatnonzero(~highs)
        self._high_part = (ones - np.arange(len(ones))).astype(np.uint32)
        # For each possible high part, the number of values with a smaller high part.
        self._before_high = np.concatenate(([0], zeros - np.arange(len(zeros)))).astype(
            np.uint32
        )

    def __len__(self) -> int:
        return self._count

    def _low_part(self, indices: np.ndarray) -> np.ndarray:
        bit_pos = indices * self._low_bits
        return (self._low_words[bit_pos >> 3] >> (bit_pos & 7)) & (
            (1 << self._low_bits) - 1
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = self._high_part.take(indices).astype(np.int64)
        return (high << self._low_bits) | self._low_part(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        If there is no such value, the index is the length of the sequence.
        """
        high, low = targets >> self._low_bits, targets & ((1 << self._low_bits) - 1)
        indices = self._before_high.take(high, mode="clip").astype(np.int64)
        stops = self._before_high.take(high + 1, mode="clip")
        is_match = np.zeros(len(targets), bool)
        # Binary search the few values that share the target's high part.
        active = np.flatnonzero(indices < stops)
        start, stop, low = indices.take(active), stops.take(active), low.take(active)
        while len(active):
            mid = (start + stop) >> 1
            mid_low = self._low_part(mid)
            is_match[active.compress(mid_low == low)] = True
            is_below = mid_low < low
            start = indices[active] = start + is_below * (mid + 1 - start)
            stop = mid + is_below * (stop - mid)
            remaining = np.flatnonzero(start < stop)
            active, start, stop, low = (
                x.take(remaining) for x in (active, start, stop, low)
            )
        return indices, is_match
