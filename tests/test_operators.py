"""Tests comparing the generic operators with brute-force results on data skewed by one hot key."""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelhouse.operators import merge, ordered
from funnelhouse.operators.absorption import absorption_probabilities
from funnelhouse.operators.co_occurrence import frequent_pairs
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.lookups import nullify_unmatched
from funnelhouse.operators.ordered import OrderedGroups
from funnelhouse.operators.quantiles import decimal_quantiles
from funnelhouse.scratch import Scratch
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


KEYS = st.sampled_from(["a", "b", "", None])
VALUES = st.none() | st.integers(0, 9)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    stored=st.dictionaries(KEYS, VALUES),
    updates=st.lists(st.tuples(KEYS, VALUES), max_size=8),
)
def test_upserts_match_dict_update_semantics(spark, stored, updates):
    target_df = create_dataframe(spark, "id string, value int", list(stored.items()))
    sequenced_updates = [(*update, seq) for seq, update in enumerate(updates)]
    batch_df = create_dataframe(
        spark, "id string, value int, place int", sequenced_updates * 2
    )
    expected = Counter((stored | dict(updates)).items())

    for merged_df in (
        merge.upsert(
            target_df, merge.latest_per_key(batch_df, ["id"], "place"), ["id"]
        ),
        merge.upsert_latest(target_df, batch_df, ["id"], "place"),
    ):
        assert Counter(map(tuple, merged_df.collect())) == expected


@pytest.mark.parametrize("guess", ["id >= 49990", "true", "false", "boolean(NULL)"])
def test_upsert_predicted_is_correct_for_any_predicate(spark, scratch, set_conf, guess):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    target_df = scratch.store(spark.range(100_000).selectExpr("id", "'old' AS payload"))
    batch_df = scratch.store(
        spark.range(50_000, 120_000).selectExpr("id", "'new' AS payload")
    )
    merged_df = merge.upsert_predicted(target_df, batch_df, F.expr(guess), scratch)

    summary = (
        merged_df.groupBy("payload")
        .agg(F.count("*"), F.min("id"), F.max("id"))
        .collect()
    )
    assert sorted(summary) == [
        ("new", 70_000, 50_000, 119_999),
        ("old", 50_000, 0, 49_999),
    ]
    is_shuffled = (
        "SortMergeJoin" in merged_df._jdf.queryExecution().sparkPlan().toString()
    )
    assert is_shuffled == (guess != "id >= 49990")


def test_hot_key_lookup_uses_skew_join(spark, scratch, set_conf, like_a_cluster):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = scratch.store(spark.range(0, 90_000, step=2))
    summary_df = nullify_unmatched(skewed_df, "key", lookup_df).selectExpr(
        "count(key)", "sum(id)"
    )

    assert summary_df.collect()[0][0] == 60_000
    assert "skew=true" in summary_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("slice_count", [1, 8])
def test_window_functions_are_correct_across_slice_boundaries(
    spark, scratch, like_a_cluster, set_conf, slice_count
):
    set_conf({"spark.sql.shuffle.partitions": str(slice_count)})
    rng = Random(2)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold {rng.randrange(40)}"]),
            rng.choice([None, 1, 2, 3]),
            seq,
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for seq in range(600)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] or math.inf, row[2])):
        groups[row[0]].append(row)
    expected = [
        {
            "seq": row[2],
            "highest": max(preceding_values, default=None),
            "total": sum(preceding_values),
            "place": index,
            "size": len(group),
            "before": {"seq": group[index - 1][2]} if index else None,
            "after": {"seq": group[index + 1][2]} if index + 1 < len(group) else None,
        }
        for group in groups.values()
        for index, row in enumerate(group)
        for preceding_values in [
            [prev[3] for prev in group[:index] if prev[3] is not None]
        ]
    ]

    df = create_dataframe(spark, "key string, time int, seq int, value int", rows)
    ordered_groups = OrderedGroups.of(df, ["key"], ["time", "seq"], scratch)
    result = ordered_groups.with_running(
        highest=ordered.max_before("value"),
        total=ordered.sum_before("value"),
        place=ordered.count_before(),
        size=ordered.group_size(),
        before=ordered.lag_row("seq"),
        after=ordered.lead_row("seq"),
    )
    assert_same_rows(collect_rows(result.rows.drop("key", "time", "value")), expected)
    max_slice_size = max(
        row["count"]
        for row in ordered_groups._sliced.groupBy("_slice").count().collect()
    )
    assert max_slice_size < 1.5 * len(rows) / slice_count


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark, scratch):
    chain = [f"chain {n:04d}" for n in range(1_000)]
    leaves = [f"leaf {n}" for n in range(500)]
    isolated_edges = [("x", "y"), ("y", "x"), ("z", "z")]
    edges = [*pairwise(chain), *(("hub", leaf) for leaf in leaves), *isolated_edges]

    members = defaultdict(list)
    labels_df = connected_components(
        create_dataframe(spark, "a string, b string", edges), scratch
    )
    for row in labels_df.collect():
        members[row.component].append(row.id)
    expected = [chain, ["hub", *leaves], ["x", "y"], ["z"]]
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("min_shared", [2, 4])
def test_frequent_pairs_are_exact_when_baskets_are_split_into_blocks(
    spark, scratch, min_shared
):
    rng = Random(4)
    sizes = [60, 25, 25, 20] + [rng.randrange(1, 7) for _ in range(80)]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    item_counts = Counter(item for items in baskets for item in items)
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]

    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    basket_items_df = create_dataframe(spark, "basket int, item int", basket_items)
    pairs_df = frequent_pairs(basket_items_df, min_shared, scratch, items_per_block=4)
    assert expected and sorted(map(tuple, pairs_df.collect())) == sorted(expected)


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark, scratch):
    large_basket_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    basket_items_df = large_basket_df.union(
        create_dataframe(spark, "basket bigint, item bigint", [(1, 5), (1, 9)])
    )
    [pair] = frequent_pairs(basket_items_df, 2, scratch).collect()
    assert tuple(pair) == (5, 9, 2, 2, 2)


def test_absorption_probabilities_handle_cycles(spark, scratch):
    transitions = [
        *[("a", True, None)] * 60,
        *[("a", False, None)] * 39,
        ("a", False, "b"),
        ("b", False, "a"),
        *[("b", False, "no moves")] * 9,
        ("trap", False, "other trap"),
        ("other trap", False, "trap"),
        ("fork", False, "trap"),
        ("fork", False, "b"),
        *[("fork", False, "fork"), ("stuck", False, "stuck")] * 50,
    ]
    transitions_df = create_dataframe(
        spark, "state string, succeeds boolean, next_state string", transitions
    )
    rows = absorption_probabilities(transitions_df, scratch).collect()

    prob_a = 0.6 / (1 - 0.01 * 0.1)
    expected = {
        "a": prob_a,
        "b": prob_a / 10,
        "fork": prob_a / 20,
        "trap": 0,
        "other trap": 0,
        "stuck": 0,
    }
    assert {row.id: row.chance for row in rows} == pytest.approx(
        expected, rel=1e-9, abs=0
    )
    assert {row.id: row.weight for row in rows} == Counter(
        transition[0] for transition in transitions
    )


def test_absorption_probabilities_of_long_symmetric_random_walk(spark, scratch):
    length = 3_000
    transitions_df = spark.range(1, length).selectExpr(
        "id", "explode(array(id - 1, id + 1)) AS target"
    )
    transitions_df = transitions_df.selectExpr(
        "string(id) AS state",
        f"target = {length} AS succeeds",
        "string(target) AS next_state",
    )
    probabilities = {
        int(row.id): row.chance
        for row in absorption_probabilities(transitions_df, scratch).collect()
    }
    assert probabilities == pytest.approx(
        {state: state / length for state in range(1, length)}
    )


def test_quantiles_distinguish_decimals_beyond_double_precision(spark):
    values = [Decimal(10**20) + Decimal(n) / 1000 for n in range(1, 201)]
    df = create_dataframe(
        spark, "kind string, amount decimal(38,6)", [(None, v) for v in values]
    )
    [row] = decimal_quantiles(
        df, ["kind"], "amount", {"p50": 0.5, "p99": 0.99}, 1000
    ).collect()
    assert tuple(row) == (None, 200, values[99], values[197])
