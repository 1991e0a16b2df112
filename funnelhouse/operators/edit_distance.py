"""Find all pairs of texts within a small edit distance, without a cross join.

Split the shorter text into equal segments. With at most k edits, all but k segments appear
unchanged in the other text, offset by no more than the number of preceding edits. Each text gets a
blocking key for every choice of k omitted segments, and probes for those keys at every possible
offset. Candidates must match over most of their length; a common suffix like "Ltd" is not enough.
"""

from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.lookups import add_lookup_columns


def _generate_blocking_keys(
    texts: DataFrame, num_segments: int, length_deltas: list[tuple[int, ...]]
) -> DataFrame:
    """Generate each text's `key`s. A delta tuple gives the length change per omitted segment."""
    num_omitted = len(length_deltas[0])
    omitted = [
        [-1, *indices, num_segments]
        for indices in combinations(range(num_segments), num_omitted)
    ]
    shifts = [[0, *accumulate(deltas)] for deltas in length_deltas]

    def boundary_sql(segment: str) -> str:
        return f"int(({segment}) * size div {num_segments})"

    def substring_sql(index: int) -> str:
        start = boundary_sql(f"left_out[{index}] + 1")
        stop = boundary_sql(f"left_out[{index + 1}]")
        return f"substring(text, {start} + shifts[{index}] + 1, {stop} - {start})"

    substrings = ", ".join(map(substring_sql, range(num_omitted + 1)))
    return (
        texts.select("id", "text", F.explode(F.lit(shifts)).alias("shifts"))
        .withColumn("size", F.expr(f"bigint(length(text) - shifts[{num_omitted}])"))
        .where("size >= 0")
        .withColumn("left_out", F.explode(F.lit(omitted)))
        .selectExpr("id", f"xxhash64(size, left_out, {substrings}) AS key")
    )


def find_similar_pairs(
    texts: DataFrame, max_distance: int, segments_per_key: int = 6
) -> DataFrame:
    """Return ids `a` < `b` and their `distance` for rows whose `text` is within `max_distance`.

    Uses Levenshtein distance over code points. Input texts must be deduplicated. Raising
    `segments_per_key` produces more keys but fewer candidate pairs, without changing the result.
    """
    if max_distance < 0:
        raise ValueError("a distance cannot be negative")
    num_segments = segments_per_key + max_distance
    delta_range = range(-max_distance, max_distance + 1)
    length_deltas = [
        deltas
        for deltas in product(delta_range, repeat=max_distance)
        if sum(map(abs, deltas)) <= max_distance and sum(deltas) >= 0
    ]
    index_keys = _generate_blocking_keys(
        texts, num_segments, [(0,) * max_distance]
    ).withColumnRenamed("id", "other")
    pairs = (
        _generate_blocking_keys(texts, num_segments, length_deltas)
        .join(index_keys, "key")
        .where("id != other")
        .selectExpr("least(id, other) AS a", "greatest(id, other) AS b")
        .distinct()
    )
    pairs = add_lookup_columns(
        add_lookup_columns(pairs, "a", texts, text_a="text"), "b", texts, text_b="text"
    )
    distance = F.levenshtein("text_a", "text_b", max_distance).alias("distance")
    return pairs.select("a", "b", distance).where("distance >= 0")
