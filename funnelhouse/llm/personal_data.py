"""Detect and redact PII with weak supervision. Uses only DataFrame functions.

The first pass over the corpus aggregates labeler votes on all candidate spans. From those counts,
`weak_supervision` estimates each labeler's reliability and trains the span classifier. The second
pass applies the classifier within each row, so document text is never shuffled.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.llm.expressions import let, prefix_scan, text_or_empty, total
from funnelhouse.llm.personal_candidates import PII_KINDS, find_candidate_spans
from funnelhouse.llm.personal_labelers import LABELERS
from funnelhouse.llm.weak_supervision import Classifier, train_classifier

MIN_PROBABILITY = 0.55
_PIECE_CHARS = 1024

# Shape features as (span field, pattern) pairs, used alongside the span's kind and labeler votes.
_SHAPE_FEATURE_PATTERNS = [
    ("value", "^.{16}"),
    ("value", " "),
    ("value", r"\p{Lu}"),
    ("before", r"[:=]\W{0,3}$"),
]


def _extract_span_features(span: Column) -> Column:
    """Return a span's feature vector: labeler votes, one-hot kind, then shape features."""
    votes = (labeler(span) for labeler in LABELERS.values())
    features = [span["kind"] == kind for kind in range(len(PII_KINDS))]
    features += [
        span[field].rlike(pattern) for field, pattern in _SHAPE_FEATURE_PATTERNS
    ]
    return F.array(*votes, *(feature.cast("int") for feature in features))


def train_span_classifier(documents: DataFrame) -> Classifier:
    """Train on all candidate spans. If there are none, all labelers get equal weight."""
    features = F.transform(
        find_candidate_spans(text_or_empty()), _extract_span_features
    )
    # Collects only one row per distinct feature vector, regardless of corpus size.
    feature_groups = documents.select(
        F.explode_outer(features).alias("features")
    ).groupBy("features")
    rows = sorted(row for row in feature_groups.count().collect() if row["features"])
    n_features = len(LABELERS) + len(PII_KINDS) + len(_SHAPE_FEATURE_PATTERNS)
    feature_matrix = np.array([row["features"] for row in rows], float).reshape(
        -1, n_features
    )
    votes, span_features = np.hsplit(feature_matrix, [len(LABELERS)])
    return train_classifier(
        votes, span_features, np.array([row["count"] for row in rows], float)
    )


def detect_pii_spans(
    text: Column, classifier: Classifier, min_probability: float = MIN_PROBABILITY
) -> Column:
    """Return the base spans in non-null `text`, plus the proposals the classifier accepts."""
    weights = F.lit(classifier.vote_weights + classifier.trait_weights)

    def score_span(span: Column) -> Column:
        logit = total(
            F.zip_with(
                _extract_span_features(span), weights, lambda x, weight: x * weight
            ),
            0.0,
        )
        return F.struct(
            F.lit(PII_KINDS)[span["kind"]].alias("kind"),
            *(span[field].alias(field) for field in ("start", "end", "is_base")),
            (1 / (1 + F.exp(-logit))).alias("probability"),
        )

    spans = F.transform(find_candidate_spans(text), score_span)
    return F.filter(
        spans, lambda span: span["is_base"] | (span["probability"] >= min_probability)
    )


def find_pii(
    documents: DataFrame,
    classifier: Classifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add `spans`, an array of structs with `kind`, `start`, `end`, `is_base` and `probability`.

    Offsets are zero-based, in code points, and end-exclusive. Spans are sorted by start, then by
    kind in `PII_KINDS` order. Only base spans of different kinds can overlap. Null or empty text
    has no spans. If `classifier` is omitted, one is trained on `documents` without deduplication.
    """
    classifier = classifier or train_span_classifier(documents)
    spans = detect_pii_spans(text_or_empty(), classifier, min_probability)
    # Wrap in a generator so the spans are evaluated once, however often they are used downstream.
    return documents.withColumn("spans", F.explode(F.array(spans)))


def _redact_spans(text: Column, spans: Column) -> Column:
    def replace_spans(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            first_chunk, last_chunk = (
                F.floor(offset / _PIECE_CHARS).cast("int") for offset in (start, stop)
            )
            joined_chunks = F.array_join(
                F.transform(
                    F.sequence(first_chunk, last_chunk), lambda i: F.get(chunks, i)
                ),
                "",
            )
            return F.substring(joined_chunks, start % _PIECE_CHARS + 1, stop - start)

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    # Substring extraction scans from the start of the string, so split long text into chunks first.
    chunks_expr = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE_CHARS}}}"), 0)
    max_ends_expr = prefix_scan(spans["end"], F.greatest)
    redacted = let(
        chunks_expr,
        lambda chunks: let(
            max_ends_expr, lambda max_ends: replace_spans(chunks, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def redact_personal_data(
    documents: DataFrame,
    classifier: Classifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a tag such as [EMAIL].

    Overlapping spans are merged and use the first span's tag. Null text stays null.
    """
    classifier = classifier or train_span_classifier(documents)
    spans_expr = detect_pii_spans(text_or_empty(), classifier, min_probability)
    redacted = let(spans_expr, lambda spans: _redact_spans(F.col("text"), spans))
    return documents.withColumn("text", F.explode(F.array(redacted)))
