"""A static range asymmetric numeral system (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol i of a block is assigned to lane i modulo the lane count. Each lane has a 64-bit state, and
all lanes share one stream of 32-bit words, so each step codes one symbol per lane in parallel. A
*checkpoint* stores the lane states and the stream offset at a given step. The decoder runs from
all checkpoints in parallel.
"""

import zlib
from typing import NamedTuple

import numpy as np

PRECISION = 20
_STATE_LOWER_BOUND = 1 << 31
_STEPS_PER_CHECKPOINT = 512
_CHECKPOINTS_PER_BLOCK = 2


class EncodedBlock(NamedTuple):
    """A block of encoded symbols that can be decoded independently, given the frequency table."""

    symbol_count: int
    lanes: int
    checkpoints: bytes  # per checkpoint: offset into `words`, then lane states; little-endian uint64
    words: bytes  # little-endian uint32
    crc32: int  # checksum of the symbols as little-endian uint32


def normalize_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies summing to 2 ** PRECISION, with at least 1 per observed symbol."""
    is_present = counts > 0
    remaining_slots = (1 << PRECISION) - is_present.sum()
    if remaining_slots < 0:
        raise ValueError(f"more than {1 << PRECISION} distinct symbols")
    if not is_present.any():
        return np.zeros(len(counts), np.int64)
    boundaries = np.rint(np.cumsum(counts) / counts.sum() * remaining_slots).astype(
        np.int64
    )
    return np.diff(boundaries, prepend=0) + is_present


class RansCoder:
    """Encodes and decodes blocks using a fixed frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self._symbol_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )
        # An extra symbol pads the last step. It spans the full range, so it leaves states unchanged.
        self._padding = len(frequencies)
        self._frequency = np.append(frequencies, 1 << PRECISION).astype(np.uint64)
        self._first_slot = np.append(np.cumsum(frequencies) - frequencies, 0).astype(
            np.uint64
        )

    def encode(self, symbols: np.ndarray) -> EncodedBlock:
        if (symbols >= self._padding).any() or not self._frequency[symbols].all():
            raise ValueError("a symbol is missing from the frequency table")
        lanes = max(
            -(-len(symbols) // (_STEPS_PER_CHECKPOINT * _CHECKPOINTS_PER_BLOCK)), 1
        )
        steps = np.append(
            symbols, np.full(-len(symbols) % lanes, self._padding)
        ).reshape(-1, lanes)
        states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
        words = np.empty(steps.size, "<u4")
        offset = steps.size
        checkpoints = []
        # rANS is last-in, first-out, so encode symbols and write words in reverse order.
        for step in reversed(range(len(steps))):
            frequency = self._frequency[steps[step]]
            renorm_lanes = np.flatnonzero(states >> (63 - PRECISION) >= frequency)
            words[offset - len(renorm_lanes) : offset] = states[renorm_lanes]
            offset -= len(renorm_lanes)
            states[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(states, frequency)
            states = (quotient << PRECISION) + remainder + self._first_slot[steps[step]]
            if step % _STEPS_PER_CHECKPOINT == 0:
                checkpoints.insert(0, np.insert(states, 0, offset))
        checkpoints = np.array(checkpoints, "<u8").reshape(-1, lanes + 1)
        checkpoints[:, 0] -= offset
        checksum = zlib.crc32(symbols.astype("<u4"))
        return EncodedBlock(
            len(symbols),
            lanes,
            checkpoints.tobytes(),
            words[offset:].tobytes(),
            checksum,
        )

    def decode(self, block: EncodedBlock) -> np.ndarray:
        """Decode a block into symbols. Raises ValueError on a checksum mismatch."""
        checkpoints = np.frombuffer(block.checkpoints, "<u8").reshape(
            -1, block.lanes + 1
        )
        offsets = checkpoints[:, :1].astype(np.int64) - 1
        states = checkpoints[:, 1:]
        words = np.frombuffer(block.words + bytes(4), "<u4")
        step_count = min(-(-block.symbol_count // block.lanes), _STEPS_PER_CHECKPOINT)
        symbols = np.empty((len(checkpoints), step_count, block.lanes), "<u4")
        for step in range(step_count):
            slots = states & ((1 << PRECISION) - 1)
            decoded = symbols[:, step] = self._symbol_of_slot.take(slots.view(np.int64))
            slot_offsets = slots - self._first_slot.take(decoded)
            states = (
                self._frequency.take(decoded) * (states >> PRECISION) + slot_offsets
            )
            needs_renorm = states < _STATE_LOWER_BOUND
            offsets = offsets[:, -1:] + np.cumsum(needs_renorm, axis=1)
            states = np.where(
                needs_renorm, (states << 32) | words.take(offsets, mode="clip"), states
            )
        symbols = symbols.reshape(-1)[: block.symbol_count]
        if zlib.crc32(symbols) != block.crc32:
            raise ValueError("a block does not match its checksum")
        return symbols
