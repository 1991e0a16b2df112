import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from funnelhouse.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.corpus import create_documents_df, make_edge_case_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("only_scalable_plans")


def _poisson_quantile(rate: float, prob: float) -> int:
    cdf = 0.0
    for count in range(100_000):
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        if cdf > prob:
            return count


def test_copy_counts_match_poisson_quantiles_and_source_weights(spark):
    sources = ["web"] * 6000 + ["books"] * 900 + [None] * 98 + ["rare", "unwanted"]
    documents_df = create_documents_df(
        spark, [(i, "nine char", "en", s) for i, s in enumerate(sources)]
    )
    weights = {"web": 4, "books": 3, None: 1, "rare": 2, "absent": 5}
    actual = collect_tuples(
        mix_sources(documents_df, weights, seed=3), "doc_id", "source", "copy"
    )

    hashes = collect_tuples(
        documents_df.withColumn("hash", F.xxhash64(F.lit(3), "doc_id", "text")), "hash"
    )
    rates = {
        s: weights.get(s, 0) / 10 * len(sources) / n
        for s, n in Counter(sources).items()
    }
    expected = [
        (doc_id, source, copy_index)
        for doc_id, (source, (hash_value,)) in enumerate(zip(sources, hashes))
        if rates[source]
        for copy_index in range(
            _poisson_quantile(rates[source], hash_value % 2**64 / 2**64)
        )
    ]
    assert Counter(actual) == Counter(expected)
    for source, count in Counter(source for _, source, _ in actual).items():
        assert count / len(sources) == pytest.approx(weights[source] / 10, abs=0.025)
    first_half_counts = Counter(source for _, source, _ in actual[: len(actual) // 2])
    assert first_half_counts["rare"] / len(sources) == pytest.approx(0.1, abs=0.02)


def test_order_depends_on_seed_but_not_partitioning(spark):
    documents_df = create_documents_df(
        spark, [(i, "text", "en", f"s{i % 3}") for i in range(300)]
    )
    order = collect_tuples(mix_sources(documents_df), "doc_id", "copy")
    assert order == collect_tuples(
        mix_sources(documents_df.repartition(5)), "doc_id", "copy"
    )
    assert order != collect_tuples(mix_sources(documents_df, seed=1), "doc_id", "copy")


def test_default_weights_are_proportional_to_sqrt_of_source_size(spark):
    documents_df = create_documents_df(
        spark, [(1, "x" * 8, "en", "large"), (2, None, "en", "small")]
    )
    rates = sorted(
        collect_tuples(
            compute_sampling_rates(documents_df, epochs=2),
            "source",
            "size",
            "weight",
            "rate",
        )
    )
    assert rates == [("large", 9, 0.75, pytest.approx(15 / 9)), ("small", 1, 0.25, 5.0)]


def test_sampling_preserves_edge_case_rows(spark):
    documents_df = create_documents_df(spark, make_edge_case_rows())
    mixed_df = mix_sources(documents_df, epochs=20)
    assert mixed_df.columns == documents_df.columns
    assert set(collect_tuples(mixed_df, "doc_id", "text", "poisson")) == {
        (*r, "extra") for r in make_edge_case_rows()
    }
    assert mix_sources(create_documents_df(spark, [])).count() == 0
    assert mix_sources(documents_df, weights={}).count() == 0
    with pytest.raises(ValueError):
        mix_sources(documents_df, {"web": -1})
