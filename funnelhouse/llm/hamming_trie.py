"""Link 64-bit fingerprints within a given Hamming distance using a binary trie self-join.

The join traverses node pairs and prunes a pair once the Hamming distance between its prefixes
exceeds the error budget. Allowing the full budget at the root would leave thousands of candidate
pairs per node. Instead, the bits are split into `max_distance + 1` blocks, and the budget starts
at 0 and grows by 1 per block. By the cycle lemma, every matching pair stays within that budget for
at least one starting block, so one trie per rotation finds all matches.

Spark traverses the upper levels, where a node is a set of rows, until a node pair fits in one
task. The task traverses the remaining levels and emits a spanning forest of the edges it finds.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.batches import find_run_starts
from funnelhouse.llm.runtime import get_shuffle_partitions, store
from funnelhouse.scratch import Scratch

_BITS_PER_LEVEL = 2
_PAIR_BATCH_SIZE = 1 << 16
_NODE_PAIR_KEYS = ["rotation", "depth", "difference", "low"]


def _block_starts(max_distance: int) -> list[int]:
    return [
        math.ceil(64 * block / (max_distance + 1)) for block in range(max_distance + 1)
    ]


def _error_budgets(max_distance: int) -> np.ndarray:
    """Return the allowed number of bit errors, indexed by rotation and prefix length (0 to 64)."""
    starts = np.array(_block_starts(max_distance))
    rotated_starts = (starts[None, :] - starts[:, None]) % 64
    blocks_in_prefix = (rotated_starts[:, None, :] < np.arange(65)[None, :, None]).sum(
        axis=2
    )
    return np.maximum(blocks_in_prefix - 1, 0)


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return np.bitwise_count(values)


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union `a` with `b` pairwise and return the smallest index in each element's component."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _first_of_right_child(
    keys: np.ndarray, last: np.ndarray, suffix_bits: np.ndarray
) -> np.ndarray:
    return np.searchsorted(keys, keys[last] >> (suffix_bits - 1) << (suffix_bits - 1))


def join_subtries(
    keys: np.ndarray, pairs: np.ndarray, budget: np.ndarray
) -> np.ndarray:
    """Map each of the sorted, distinct `keys` to the first index in its connected component.

    The trie is implicit and path-compressed: a node is a range of keys, and its prefix is the
    common prefix of its first and last key. Each column of `pairs` is an initial node pair, given
    as the inclusive indices (a_first, a_last, b_first, b_last).
    """
    roots = np.arange(len(keys))
    run_ids = np.arange(len(keys))
    stack = [pairs]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIR_BATCH_SIZE:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        a, a_last, b, b_last = pairs
        suffix_bits_a = _bit_length(keys[a] ^ keys[a_last])
        suffix_bits_b = _bit_length(keys[b] ^ keys[b_last])
        suffix_bits = np.maximum(suffix_bits_a, suffix_bits_b)
        is_candidate = (
            np.bitwise_count((keys[a] ^ keys[b]) >> suffix_bits)
            <= budget[64 - suffix_bits]
        )
        # Pairs already within one component add no edges; pruning them keeps dense clusters cheap.
        is_uniform = (run_ids[a] == run_ids[a_last]) & (run_ids[b] == run_ids[b_last])
        is_candidate &= ~(is_uniform & (roots[a] == roots[b]))

        if (is_match := is_candidate & (suffix_bits == 0)).any():
            roots = _union_components(roots, a[is_match], b[is_match])
            run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
        if (is_internal := is_candidate & (suffix_bits > 0)).any():
            shallower_first = np.where(
                suffix_bits_a >= suffix_bits_b, pairs, pairs[[2, 3, 0, 1]]
            )
            a, a_last, b, b_last = shallower_first[:, is_internal]
            right = _first_of_right_child(keys, a_last, suffix_bits[is_internal])
            is_self_pair = a == b
            left_pairs = a, right - 1, b, np.where(is_self_pair, right - 1, b_last)
            right_pairs = right, a_last, np.where(is_self_pair, right, b), b_last
            cross_pairs = np.array([a, right - 1, right, a_last])[:, is_self_pair]
            stack.append(np.hstack([left_pairs, right_pairs, cross_pairs]))
    return roots


def _find_group_spanning_edges(members: pa.Table, budgets: np.ndarray) -> pa.Table:
    """Find spanning edges for node pairs that share a rotation, depth and prefix XOR."""
    rotation, depth, prefix_xor = (
        members[name][0].as_py() for name in _NODE_PAIR_KEYS[:3]
    )
    keys = members["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    fingerprints = members["fingerprint"].to_numpy()[order]

    starts = find_run_starts(keys >> (64 - depth))
    ends = np.append(starts[1:], len(keys)) - 1
    prefixes = keys[starts] >> (64 - depth)
    target_prefixes = prefixes ^ np.uint64(prefix_xor % (1 << 64))
    match_indices = np.searchsorted(prefixes, target_prefixes).clip(
        max=len(prefixes) - 1
    )
    is_pair = (prefixes[match_indices] == target_prefixes) & (
        prefixes <= target_prefixes
    )
    pairs = np.array([starts, ends, starts[match_indices], ends[match_indices]])[
        :, is_pair
    ]

    root_fingerprints = fingerprints[join_subtries(keys, pairs, budgets[rotation])]
    is_non_root = root_fingerprints != fingerprints
    return pa.table(
        {"a": fingerprints[is_non_root], "b": root_fingerprints[is_non_root]}
    )


def _with_node_pair_key(members: DataFrame) -> DataFrame:
    """Add the key column `low`, the smaller of the two prefixes in each row's node pair."""
    prefix = "shiftrightunsigned(key, 64 - depth)"
    return members.withColumn("low", F.expr(f"least({prefix}, {prefix} ^ difference)"))


def _expand_node_pairs(members: DataFrame, budgets: np.ndarray) -> DataFrame:
    """Expand each node pair into the child pairs that are within the error budget."""
    step = f"least({_BITS_PER_LEVEL}, 64 - depth)"
    budget_arrays = ", ".join(f"array({', '.join(map(str, row))})" for row in budgets)
    base_xor = f"shiftleft(difference, {step})"
    children = members.selectExpr(
        "fingerprint",
        "rotation",
        "key",
        f"depth + {step} AS depth",
        f"explode(sequence({base_xor}, {base_xor} + (shiftleft(1, {step}) - 1))) AS difference",
    )
    within_budget = f"bit_count(difference) <= array({budget_arrays})[rotation][depth]"
    return _with_node_pair_key(children.where(within_budget))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, task_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within the distance.

    The `fingerprint` values must be distinct. Node pairs with more than `task_size` fingerprints
    are split before being assigned to a task.
    """
    if not 0 <= max_distance < 64 or task_size < 2:
        raise ValueError("max_distance must be from 0 to 63, and task_size at least 2")
    budgets = _error_budgets(max_distance)
    # The first block must match exactly, so each node at that depth is paired only with itself.
    rotation_exprs = (
        f"({rotation} AS rotation,"
        f" shiftleft(fingerprint, {start}) | shiftrightunsigned(fingerprint, {-start % 64}) AS key,"
        f" {(budgets[rotation] == 0).sum() - 1} AS depth, 0L AS difference)"
        for rotation, start in enumerate(_block_starts(max_distance))
    )
    members = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(rotation_exprs)}))"
    )
    members = _with_node_pair_key(members)

    ready_members = members.limit(0)
    while True:
        sizes = members.groupBy(_NODE_PAIR_KEYS).count()
        hot_keys = store(
            sizes.where(F.col("count") > task_size).select(_NODE_PAIR_KEYS), scratch
        )
        if hot_keys.isEmpty():
            break
        ready_members = ready_members.unionByName(
            members.join(hot_keys, _NODE_PAIR_KEYS, "left_anti")
        )
        members = members.join(hot_keys, _NODE_PAIR_KEYS, "left_semi")
        members = store(_expand_node_pairs(members, budgets), scratch)

    num_buckets = max(
        math.ceil(fingerprints.count() / task_size),
        get_shuffle_partitions(fingerprints),
    )
    return (
        ready_members.unionByName(members)
        .withColumn("lot", F.pmod(F.xxhash64("low"), F.lit(num_buckets)))
        .groupBy("rotation", "depth", "difference", "lot")
        .applyInArrow(
            lambda group: _find_group_spanning_edges(group, budgets), "a long, b long"
        )
    )
