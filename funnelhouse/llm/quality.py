"""Filter out documents that are outliers in their peer group. Uses only DataFrame functions.

Two base rules first reject documents with too few words or too many words in repeated passages.
Each remaining document is represented by eight features, and is rejected if its Mahalanobis
distance from the robust estimate for its language and source exceeds a threshold.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.expressions import WORD_PATTERN, let, text_or_empty, total
from funnelhouse.llm.robust_covariance import (
    SQUARED_DISTANCE,
    chi_square_quantile,
    fit_robust_covariance,
)
from funnelhouse.llm.runtime import store

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Maps each feature expression to its scale: a deviation that is always acceptable in good text.
# Square roots stabilize the variance of ratios; smoothed denominators reduce noise on short texts.
_OUTLIER_FEATURES = {
    "ln(word_chars / n_words)": 0.12,
    "ln(n_distinct_words) / ln(n_words)": 0.05,
    "sqrt(n_symbols / (word_chars + 50))": 0.04,
    "sqrt(n_punctuation / (word_chars + 50))": 0.06,
    "sqrt(n_capitals / (word_chars + 50))": 0.08,
    "sqrt(n_digits / (word_chars + 50))": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.2,
    "sqrt(n_dup_lines / (n_lines + 2))": 0.2,
}

# A document's peer groups, from most to least specific.
_PEER_GROUPS_SQL = """array(
    (0 AS width, lang, source),
    (1 AS width, lang, string(NULL) AS source),
    (2 AS width, string(NULL) AS lang, string(NULL) AS source))"""


def _count_duplicates(array: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(array, lambda values: F.size(values) - F.size(F.array_distinct(values)))


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words by combining the hashes of its two halves."""

    def make_hash_combiner(half_size: int) -> Callable[[Column], Column]:
        return lambda hashes: F.transform(
            F.slice(hashes, half_size + 1, F.size(hashes)),
            lambda right, i: F.xxhash64(hashes[i], right),
        )

    hashes = words
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, make_hash_combiner(1 << level))
    return hashes


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by sliding windows that occur more than once."""

    def build_window(start: Column) -> Column:
        ngram = F.concat_ws(" ", *(words[start + k] for k in range(REPEAT_WINDOW)))
        return F.struct(ngram.alias("words"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(windows, i - 1)["words"], F.get(windows, i + 1)["words"]
            )

        return F.sort_array(F.filter(windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        window_size = F.lit(REPEAT_WINDOW)
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, window_size),
            )
        )

    windows = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_window)
    )
    # Duplicate windows have duplicate hashes, so this check lets most texts skip the sort.
    may_repeat = _count_duplicates(_window_hashes(words)) > 0
    return F.when(
        may_repeat, let(let(windows, find_duplicate_starts), count_covered_words)
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. `text` must not be null."""

    def compute_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_punctuation": F.regexp_count(text, F.lit(r"[\p{P}\p{S}]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(lines_with_words, lambda lines: compute_stats(words, lines)),
    )


def _evaluate_quality(
    documents: DataFrame,
    passthrough_col: Column,
    false_alarm_rate: float,
    min_peers: int,
) -> DataFrame:
    """Score documents, storing `passthrough_col` with the statistics to avoid a later join."""
    stats = documents.select(
        passthrough_col,
        "lang",
        "source",
        F.inline(F.array(text_statistics(text_or_empty()))),
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    features_sql = ", ".join(
        f"{expr} / {scale}" for expr, scale in _OUTLIER_FEATURES.items()
    )
    points = store(
        stats.withColumn("base_failed", F.expr(base_failed_sql)).withColumn(
            "point", F.expr(f"if(base_failed, NULL, array({features_sql}))")
        )
    )

    peer_points = points.where("NOT base_failed").selectExpr(
        f"explode({_PEER_GROUPS_SQL}) AS group", "point"
    )
    estimates = fit_robust_covariance(peer_points, len(_OUTLIER_FEATURES)).where(
        F.col("members") >= min_peers
    )
    most_specific_estimates = (
        points.select("lang", "source")
        .distinct()
        .selectExpr("(lang, source) AS origin", f"explode({_PEER_GROUPS_SQL}) AS group")
        .join(estimates, "group")
        .groupBy("origin")
        .agg(F.expr("min_by((center, whitener), group.width) AS estimate"))
    )
    max_distance = (
        chi_square_quantile(1 - false_alarm_rate, len(_OUTLIER_FEATURES)) ** 0.5
    )
    return (
        points.withColumn("origin", F.struct("lang", "source"))
        .join(
            store(most_specific_estimates.select("origin", "estimate.*")),
            "origin",
            "left",
        )
        .withColumn("distance", F.expr(f"sqrt({SQUARED_DISTANCE})"))
        .withColumn(
            "kept",
            F.expr(f"NOT base_failed AND coalesce(distance <= {max_distance}, true)"),
        )
        .drop("origin", "lang", "source", "point", "center", "whitener")
    )


def assess_document_quality(
    documents: DataFrame, false_alarm_rate: float = 1e-5, min_peers: int = 40
) -> DataFrame:
    """Return `doc_id`, the `text_statistics` counts, `base_failed`, `distance` and `kept` per row.

    The `distance` threshold is set so that normally distributed points exceed it with probability
    `false_alarm_rate`. Peers are documents with the same language and source that pass the base
    rules. Groups smaller than `min_peers` fall back to the whole language, then to the corpus.
    If the corpus is also too small, `distance` is null and only the base rules apply.

    Null text is treated as empty and fails. Null is a valid grouping value for language and source.
    Duplicate rows are each counted and get the same result. Empty input produces empty output.
    """
    return _evaluate_quality(documents, F.col("doc_id"), false_alarm_rate, min_peers)


def filter_quality_documents(
    documents: DataFrame, false_alarm_rate: float = 1e-5, min_peers: int = 40
) -> DataFrame:
    """Return the rows that pass `assess_document_quality`, with all their original columns."""
    scored = _evaluate_quality(
        documents, F.struct("*").alias("row"), false_alarm_rate, min_peers
    )
    return scored.where("kept").select("row.*")
