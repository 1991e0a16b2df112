"""An Elias-Fano n-gram trie (Pibiri and Venturini, 2017), serialized as a flat binary image.

The nodes of each level are sorted by parent and then by word id, and stored in three sections:

    pointers  the start offset of each parent's children; non-decreasing
    words     the word ids plus 1, with each child range offset by the last value before it to
              keep the sequence non-decreasing
    values    the quantized probabilities of each node, one byte each

The image contains no absolute addresses, so it can be memory-mapped without deserialization.
"""

import mmap
from collections.abc import Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from funnelhouse.llm.batches import lengths_to_offsets, find_run_starts
from funnelhouse.llm.elias_fano import EliasFano, encode_sequence

NOT_FOUND = -1
# The negative log probability is quadratic in the code, for high precision near 1 and a wide range.
_DECADES = 15
_PROBABILITY_CODEBOOK = 10 ** (-_DECADES * (np.arange(256) / 255) ** 2)


def quantize(probabilities: np.ndarray) -> np.ndarray:
    neg_log_probs = -np.log10(np.clip(probabilities, _PROBABILITY_CODEBOOK[-1], 1))
    return np.rint(255 * np.sqrt(neg_log_probs / _DECADES)).astype(np.uint8)


def dequantize(codes: np.ndarray) -> np.ndarray:
    return _PROBABILITY_CODEBOOK.take(codes)


class Level(NamedTuple):
    """The trie nodes at one depth, sorted by parent and word. The root is node 0 at depth 0."""

    parents: np.ndarray
    words: np.ndarray
    probabilities: np.ndarray  # one row per node


def build_image(levels: Sequence[Level]) -> bytes:
    """Serialize the trie levels. Every node above the last level must have at least one child."""
    sections = []
    for parents, words, probabilities in levels:
        pointers = lengths_to_offsets(np.bincount(parents))
        bases = lengths_to_offsets(words[pointers[1:] - 1] + 1)
        sections += encode_sequence(pointers), encode_sequence(
            bases[parents] + words + 1
        )
        sections.append(quantize(probabilities).tobytes())
    header_bytes = 8 * (len(sections) + 1)
    offsets = header_bytes + lengths_to_offsets(list(map(len, sections)))
    return offsets.astype("<i8").tobytes() + b"".join(sections)


class Trie:
    """Looks up n-grams in a memory-mapped image without decoding its levels."""

    def __init__(self, image: mmap.mmap):
        data = np.frombuffer(image, np.uint8)
        offsets = data[: data[:8].view("<i8")[0]].view("<i8")
        self._levels = [
            (EliasFano(pointers), EliasFano(words), values)
            for pointers, words, values in batched(
                (data[a:b] for a, b in pairwise(offsets)), 3
            )
        ]

    @classmethod
    def of_bytes(cls, image: bytes) -> "Trie":
        """Copy an image into an anonymous memory map, for images from a row rather than a file."""
        mapped = mmap.mmap(-1, len(image))
        mapped.write(image)
        return cls(mapped)

    def descend(
        self,
        depth: int,
        parents: np.ndarray,
        words: np.ndarray,
        defaults: Sequence[float],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child index and quantized probabilities for each (parent, word) at `depth`."""
        pointers, sequence, values = self._levels[depth]
        # Consecutive queries often share a parent, so read its child range only once per run.
        run_starts = find_run_starts(parents)
        run_lengths = np.diff(run_starts, append=len(parents))
        clamped_parents = np.maximum(parents[run_starts], 0)
        start = pointers[clamped_parents]
        stop = pointers[clamped_parents + 1] * (parents[run_starts] != NOT_FOUND)
        bases = sequence[np.maximum(start - 1, 0)] * (start > 0)

        indices, is_match = sequence.successor(
            np.repeat(bases, run_lengths) + words + 1
        )
        missing = np.flatnonzero(~is_match | (indices >= np.repeat(stop, run_lengths)))
        codes = values.reshape(len(sequence), -1).take(indices, axis=0, mode="clip")
        indices[missing], codes[missing] = NOT_FOUND, quantize(np.array(defaults))
        return indices, codes
