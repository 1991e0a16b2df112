"""Partition trigrams into balanced shards, and build and query the trie of each shard.

Trigrams are hash-partitioned by their first word to co-locate the children of a context. To handle
skew, a high-frequency first word is *split* across shards by salting with the second word, and a
high-frequency bigram by salting with the third. No single shard has the full child count of a
split context, so the probabilities of these few contexts are stored outside the tries.
"""

from typing import NamedTuple

import numpy as np

from funnelhouse.llm.batches import find_run_starts, splitmix64_hash
from funnelhouse.llm.ngram_trie import NOT_FOUND, Level, Trie, build_image, quantize
from funnelhouse.llm.vocabulary import WordCounts

_PARTS_PER_LIMIT = 8
# Small enough for the lookup arrays to fit in the CPU cache.
_QUERY_BATCH_SIZE = 1 << 14
# Default probabilities for a missing node at each depth: discounted probability 0, back-off 1.
_MISSING_NODE_DEFAULTS = [[1.0], [0.0, 1.0], [0.0]]


class Smoothing(NamedTuple):
    """Interpolated absolute discounting, with a prior weight for the lower-order context.

    p(word | context) = share(count, total) + backoff(num_children, total) * p(word | lower order)
    """

    discount: float = 0.9
    prior: float = 5.0

    def share(self, count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return (count - self.discount) / (total + self.prior)

    def backoff(self, num_children: np.ndarray, total: np.ndarray) -> np.ndarray:
        return (self.prior + self.discount * num_children) / (total + self.prior)


class Sharding(NamedTuple):
    """Trigram partitioner. Its size scales with the number of shards, not with their contents."""

    words: WordCounts
    shard_count: int
    limit: int  # contexts above this frequency are split
    pair_keys: np.ndarray  # keys of the split bigrams, sorted ascending
    pair_counts: np.ndarray

    @property
    def split_words(self) -> int:
        return self.words.ids_above(self.limit)

    @property
    def split_totals(self) -> np.ndarray:
        """Counts of the split contexts, indexed by *slot*: unigrams first, then bigrams."""
        return np.concatenate(
            (self.words.of_ids(np.arange(self.split_words)), self.pair_counts)
        )

    def keys_of_pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return a key for each bigram of two split words, or NOT_FOUND for any other bigram.

        Only bigrams of split words can exceed the frequency limit.
        """
        is_candidate = np.maximum(first, second) < self.split_words
        return np.where(is_candidate, first * self.split_words + second, NOT_FOUND)

    def slots_of_pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        if not len(self.pair_keys):
            return np.full(len(first), NOT_FOUND)
        keys = self.keys_of_pairs(first, second)
        indices = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where(
            self.pair_keys[indices] == keys, self.split_words + indices, NOT_FOUND
        )

    def shards_of(self, trigrams: np.ndarray) -> np.ndarray:
        first, second, third = trigrams
        salt_buckets = -(-_PARTS_PER_LIMIT * self.split_totals // self.limit)
        hashes = _hash_ids(first)
        split_idx = np.flatnonzero(first < self.split_words)
        hashes[split_idx] += (
            _hash_ids(second[split_idx]) % salt_buckets[first[split_idx]]
        )
        slots = self.slots_of_pairs(first[split_idx], second[split_idx])
        split_idx = split_idx[slots != NOT_FOUND]
        slots = slots[slots != NOT_FOUND]
        hashes[split_idx] += _hash_ids(third[split_idx]) % salt_buckets[slots]
        return (hashes % self.shard_count).astype(np.min_scalar_type(self.shard_count))


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (splitmix64_hash(ids + 1) >> 2).view(np.int64)


def extract_centered_trigrams(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return three rows holding the previous, current and next token for each token in a batch.

    The end-of-text token also serves as the start-of-text token. Predictions never cross a text
    boundary, so the next token after an end-of-text token is set to end-of-text as well.
    """
    trigrams = np.full((3, len(ids)), ids[-1])
    trigrams[0, 1:], trigrams[1], trigrams[2, :-1] = ids[:-1], ids, ids[1:]
    trigrams[2, np.cumsum(lengths) - 1] = ids[-1]
    return trigrams


def _argsort_trigrams(trigrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort the trigrams lexicographically.

    Sorting ids with their index packed into the low bits is much faster than `np.lexsort`.
    """
    order = indices = np.arange(trigrams.shape[1])
    index_bits = len(indices).bit_length()
    for words in trigrams[::-1]:
        keys = words.take(order)
        keys <<= index_bits
        keys |= indices
        keys.sort()
        keys &= (1 << index_bits) - 1
        order = order.take(keys)
    return order


def _assign_run_ids(starts: np.ndarray, length: int) -> np.ndarray:
    return np.repeat(np.arange(len(starts)), np.diff(starts, append=length))


def distinct_by_shard(
    trigrams: np.ndarray, shards: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return deduplicated trigrams sorted by shard then ids, their shards, and inverse indices."""
    order = _argsort_trigrams(trigrams)
    order = order.take(np.argsort(shards.take(order), kind="stable"))
    sorted_trigrams = trigrams.take(order, axis=1)
    starts = find_run_starts(*sorted_trigrams)
    inverse = np.empty_like(order)
    inverse[order] = _assign_run_ids(starts, len(order))
    return (
        sorted_trigrams.take(starts, axis=1),
        shards.take(order.take(starts)),
        inverse,
    )


def _build_prefix_tree(
    trigrams: np.ndarray,
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Return (parents, words) for each depth, and the leaf id of each trigram.

    Adjacent trigrams with a common prefix share a node.
    """
    levels = []
    nodes = np.zeros(trigrams.shape[1], np.int64)
    for words in trigrams:
        starts = find_run_starts(nodes, words)
        levels.append((nodes.take(starts), words.take(starts)))
        nodes = _assign_run_ids(starts, len(words))
    return levels, nodes


def build_shard(
    trigrams: np.ndarray, counts: np.ndarray, sharding: Sharding, smoothing: Smoothing
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return a shard's serialized trie, and the slots and child counts of its split contexts."""
    order = _argsort_trigrams(trigrams)
    levels, leaves = _build_prefix_tree(trigrams.take(order, axis=1))
    (roots, first_ids), (bigram_parents, second_ids), (trigram_parents, third_ids) = (
        levels
    )
    unigram_counts = sharding.words.of_ids(first_ids)
    trigram_counts = np.bincount(leaves, counts[order])
    bigram_counts = np.bincount(trigram_parents, trigram_counts)
    bigram_children = np.bincount(trigram_parents)
    bigram_slots = sharding.slots_of_pairs(first_ids[bigram_parents], second_ids)
    is_split_bigram = bigram_slots != NOT_FOUND
    is_split_unigram = first_ids < sharding.split_words
    bigram_counts[is_split_bigram] = sharding.split_totals[
        bigram_slots[is_split_bigram]
    ]
    # Split bigrams span several shards, so exclude them here to avoid double counting.
    unigram_children = np.bincount(
        bigram_parents[~is_split_bigram], minlength=len(first_ids)
    )

    unigram_probs = [smoothing.backoff(unigram_children, unigram_counts)]
    bigram_probs = [
        smoothing.share(bigram_counts, unigram_counts[bigram_parents]),
        smoothing.backoff(bigram_children, bigram_counts),
    ]
    trigram_probs = [smoothing.share(trigram_counts, bigram_counts[trigram_parents])]
    image = build_image(
        [
            Level(roots, first_ids, np.transpose(unigram_probs)),
            Level(bigram_parents, second_ids, np.transpose(bigram_probs)),
            Level(trigram_parents, third_ids, np.transpose(trigram_probs)),
        ]
    )
    slots = np.concatenate((first_ids[is_split_unigram], bigram_slots[is_split_bigram]))
    return (
        image,
        slots,
        np.concatenate(
            (unigram_children[is_split_unigram], bigram_children[is_split_bigram])
        ),
    )


def compute_split_context_codes(
    slots: np.ndarray,
    num_children: np.ndarray,
    sharding: Sharding,
    smoothing: Smoothing,
) -> np.ndarray:
    """Aggregate the child counts from all shards and return the quantized values for each slot.

    Each row holds the discounted probability (bigrams only) and the back-off weight.
    """
    totals = sharding.split_totals
    parents = sharding.pair_keys // max(sharding.split_words, 1)
    num_children = np.bincount(slots, num_children, len(totals)) + np.bincount(
        parents, None, len(totals)
    )
    probs = np.zeros(len(totals))
    probs[sharding.split_words :] = smoothing.share(
        sharding.pair_counts, totals[parents]
    )
    return quantize(np.transpose([probs, smoothing.backoff(num_children, totals)]))


def _lookup_trigram_codes(trie: Trie, trigrams: np.ndarray) -> np.ndarray:
    levels, leaves = _build_prefix_tree(trigrams)
    nodes = np.zeros(1, np.int64)
    codes = np.zeros((1, 0), np.uint8)
    for depth, (parents, words) in enumerate(levels):
        nodes, level_codes = trie.descend(
            depth, nodes.take(parents), words, _MISSING_NODE_DEFAULTS[depth]
        )
        codes = np.hstack((codes.take(parents, axis=0), level_codes))
    return codes.take(leaves, axis=0)


def query_shard(
    trie: Trie | None,
    trigrams: np.ndarray,
    sharding: Sharding,
    codes_by_slot: np.ndarray,
) -> np.ndarray:
    """Return four quantized values for each trigram (a, b, c).

    In order, these are the back-off weight of a, the discounted probability and back-off weight
    of (a, b), and the discounted probability of (a, b, c).
    """
    codes = np.tile(
        quantize(np.concatenate(_MISSING_NODE_DEFAULTS)), (trigrams.shape[1], 1)
    )
    for start in range(0, len(codes) if trie else 0, _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        codes[batch] = _lookup_trigram_codes(trie, trigrams[:, batch])
    split_idx = np.flatnonzero(trigrams[0] < sharding.split_words)
    codes[split_idx, 0] = codes_by_slot[trigrams[0, split_idx], 1]
    slots = sharding.slots_of_pairs(*trigrams[:2, split_idx])
    codes[split_idx[slots != NOT_FOUND], 1:3] = codes_by_slot[slots[slots != NOT_FOUND]]
    return codes
