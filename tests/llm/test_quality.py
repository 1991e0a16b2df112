from collections import Counter
from random import Random

import numpy as np
import pytest

from funnelhouse.llm.quality import assess_document_quality, filter_quality_documents
from funnelhouse.llm.queries import quality_verdicts, read_table
from funnelhouse.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
    split_words,
)

pytestmark = pytest.mark.usefixtures("only_scalable_plans")

BASE = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def _evaluate_base_rules(doc_id: int, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.5, 7) == pytest.approx(6.346, abs=1e-3)


def test_covariance_estimate_is_robust_to_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[900, 500, 0], [500, 400, -60], [0, -60, 100]])
    inliers = rng.multivariate_normal([10, -20, 0], covariance, 6000)
    rows = [
        ("tainted", p)
        for p in np.vstack((inliers, rng.normal(400, 1, (600, 3)))).tolist()
    ]
    rows += [("constant", [1.0, 2.0, 3.0])] * 50
    estimates_df = fit_robust_covariance(
        spark.createDataFrame(rows, "group string, point array<double>"), 3
    )
    constant, contaminated = sorted(
        collect_tuples(estimates_df, "group", "center", "whitener")
    )

    assert constant[1] == pytest.approx([1, 2, 3]) and constant[2][2] == pytest.approx(
        [0, 0, 1]
    )
    whitener = np.array([row + [0] * (3 - len(row)) for row in contaminated[2]])
    assert contaminated[1] == pytest.approx([10, -20, 0], abs=2)
    assert whitener @ covariance @ whitener.T == pytest.approx(np.eye(3), abs=0.25)


def test_base_rules_match_brute_force(spark):
    rng, parts = Random(3), [
        "a",
        "a",
        "a",
        "b#",
        "<é>",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " \n",
        "\r\n",
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 300)))) for i in range(150)]
    rows += [
        (200 + n, " ".join(rng.choices("aab", k=n))) for n in range(60)
    ] + make_edge_case_rows()
    results = collect_tuples(
        assess_document_quality(create_documents_df(spark, rows), min_peers=999),
        *BASE,
        "kept",
    )
    assert Counter(row[:-1] for row in results) == Counter(
        _evaluate_base_rules(*row) for row in rows
    )
    assert all(kept != base_failed for *_, base_failed, kept in results)


def test_outliers_are_detected_per_peer_group(spark):
    def make_table_text(seed):
        return " | ".join(split_words(generate_text(seed, 80)))

    inliers = [(i, generate_text(i, 25 + 7 * i), "en", "web") for i in range(70)]
    inliers += [(100 + i, make_table_text(i), "en", "tables") for i in range(45)]
    inliers += [
        (200, generate_text(200, 90), "en", "rare"),
        *[(201, generate_text(201, 30_000), None, None)] * 2,
    ]
    outliers = [(300 + i, make_table_text(i), "en", "web") for i in range(15)]
    outliers += [
        (400, generate_text(1, 90).upper(), "en", "rare"),
        (201, make_table_text(1).upper(), None, None),
    ]
    documents_df = create_documents_df(spark, inliers + outliers + [(None, None)])
    filtered_df = filter_quality_documents(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert Counter(
        collect_tuples(filtered_df, "doc_id", "text", "lang", "source")
    ) == Counter(inliers)


def test_quality_verdicts_agree_with_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labeled_df = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_tuples(labeled_df.where("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_empty_input_returns_no_rows(spark):
    assert assess_document_quality(create_documents_df(spark, [])).count() == 0
