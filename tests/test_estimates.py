"""Check that sketches stay within error bounds and models beat baselines on a time-based holdout."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from funnelhouse import jobs
from funnelhouse.learning import deal_models, recommendations
from tests.building import parse_utc, deal, make_version, write_inputs
from tests.comparing import collect_rows
from tests.row_by_row import (
    amount_of,
    get_latest_versions,
    elements,
    get_field,
    parse_json,
    read_table,
    parse_timestamp,
)


def assert_near_quantile(estimate, values, quantile, slack):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + slack) * len(values)
    assert sum(value <= estimate for value in values) >= (quantile - slack) * len(
        values
    )


def test_amount_quantiles(spark, folder):
    amounts = defaultdict(list)
    for row in read_table(folder, "stored_deals"):
        if row["amount"] is not None:
            amounts[row["pipeline_id"], row["status"]].append(row["amount"])

    rows = collect_rows(jobs.approx_amount_quantiles(spark, str(folder)))
    assert len(rows) == len(amounts)
    for row in rows:
        values = amounts[row["pipeline_id"], row["status"]]
        assert row["deal_count"] == len(values)
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert_near_quantile(row[column], values, quantile, slack=0.005)


def test_arrival_lag(spark, folder):
    lags = defaultdict(list)
    for row in {row["seq"]: row for row in read_table(folder, "deal_export")}.values():
        if updated_at := parse_timestamp(
            get_field(parse_json(row["payload"]), "updated_at")
        ):
            lag = (row["received_at"] - updated_at) // timedelta(seconds=1)
            lags[f"{row['received_at']:%Y-%m}"].append(lag)

    rows = collect_rows(jobs.approx_arrival_lag(spark, str(folder)))
    assert len(rows) == len(lags)
    for row in rows:
        values = lags[row["month"]]
        assert row["version_count"] == len(values)
        assert row["over_hour_count"] == sum(lag > 3600 for lag in values)
        for percentile in (50, 95, 99):
            assert_near_quantile(
                row[f"p{percentile}_seconds"], values, percentile / 100, slack=0.002
            )


def test_campaign_reach(spark, folder):
    reach_by_campaign = defaultdict(lambda: defaultdict(set), {None: defaultdict(set)})
    for row in read_table(folder, "deal_export"):
        record = parse_json(row["payload"])
        if campaign_id := get_field(record, "campaign_id"):
            for reach in (reach_by_campaign[campaign_id], reach_by_campaign[None]):
                reach["deal_count"].add(row["deal_id"])
                reach["organization_count"].add(get_field(record, "organization_id"))
                reach["contact_count"].update(elements(record, "contact_ids"))

    rows = collect_rows(jobs.approx_campaign_reach(spark, str(folder)))
    assert Counter(row["campaign_id"] for row in rows) == Counter(
        list(reach_by_campaign)
    )
    for row in rows:
        assert row["is_total"] == (row["campaign_id"] is None)
        for column in ("deal_count", "organization_count", "contact_count"):
            exact_count = len(
                reach_by_campaign[row["campaign_id"]][column] - {None, ""}
            )
            assert row[column] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_hot_keys(spark, folder):
    export = read_table(folder, "deal_export")
    counts = Counter()
    for row in export:
        record = parse_json(row["payload"])
        counts["deal_id", row["deal_id"]] += 1
        counts[
            "owner_id", get_field(record, "owner_id", "user_id", "user.id", "owner.id")
        ] += 1
        counts["organization_id", get_field(record, "organization_id")] += 1

    rows = collect_rows(jobs.approx_hot_keys(spark, str(folder)))
    hot_keys = {(row["key_name"], row["key_value"]): row["row_count"] for row in rows}
    assert len(hot_keys) == len(rows)
    assert {
        key for key, n in counts.items() if key[1] and n >= 0.01 * len(export)
    } <= set(hot_keys)
    for key, estimate in hot_keys.items():
        assert key[1] and counts[key] >= 0.009 * len(export)
        assert abs(estimate - counts[key]) <= 0.001 * len(export)


def test_sketches_stay_within_bounds_when_cardinality_exceeds_capacity(spark, tmp_path):
    spark.range(200_000, numPartitions=4).selectExpr(
        "id AS seq",
        """CASE WHEN id % 100 = 0 THEN 'at the threshold'
            WHEN id % 100 = 1 AND id < 179000 THEN 'just too rare'
            ELSE string(id) END AS deal_id""",
        "timestamp'2025-01-01' AS received_at",
        """format_string('{"campaign_id": %d, "contact_ids": [%d]}', id % 2, id) AS payload""",
    ).write.parquet(str(tmp_path / "deal_export.parquet"))

    [hot_key] = jobs.approx_hot_keys(spark, str(tmp_path)).collect()
    assert (hot_key.key_value, hot_key.row_count) == (
        "at the threshold",
        pytest.approx(2_000, abs=200),
    )
    reach_df = jobs.approx_campaign_reach(spark, str(tmp_path)).select(
        "campaign_id", "contact_count"
    )
    expected = {"0": 100_000, "1": 100_000, None: 200_000}
    assert dict(reach_df.collect()) == pytest.approx(expected, rel=0.05)


def _area_under_curve(rows):
    positives = [row["win_probability"] for row in rows if row["label"] == 1]
    negatives = [row["win_probability"] for row in rows if row["label"] == 0]
    return statistics.fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def test_win_model_scores_every_deal(spark, folder):
    by_seq = sorted(read_table(folder, "deal_export"), key=lambda row: -row["seq"])
    first_seen = {row["deal_id"]: row["received_at"] for row in by_seq}
    expected = {}
    for row in get_latest_versions(folder):
        label = {"won": 1, "lost": 0}.get(
            get_field(parse_json(row["payload"]), "status")
        )
        split = (
            "train" if first_seen[row["deal_id"]] < deal_models.TRAIN_BEFORE else "test"
        )
        expected[row["deal_id"]] = ("open" if label is None else split, label)

    rows = collect_rows(jobs.deal_win_model(spark, str(folder)))
    assert len(rows) == len(expected)
    assert {row["deal_id"]: (row["split"], row["label"]) for row in rows} == expected
    assert all(0 <= row["win_probability"] <= 1 for row in rows)


def test_win_model_meets_auc_threshold_on_test_split(spark, data_root):
    rows = collect_rows(
        jobs.deal_win_model(spark, str(data_root / "sf0.01")).where("split = 'test'")
    )
    assert _area_under_curve(rows) >= 0.65


def test_win_model_has_no_leakage_from_later_versions_or_test_split(spark, tmp_path):
    def score_deals(dir_name, closing_rating, test_status):
        export = []
        for n in range(12):
            status = test_status if n >= 10 else ("won", "lost")[n % 2]
            received_at = parse_utc("2025-02-01" if n >= 10 else "2024-02-01")
            export.append(make_version(n, deal(f"d{n}", rating=n % 2), received_at))
            export.append(
                make_version(
                    100 + n, deal(f"d{n}", status=status, rating=closing_rating)
                )
            )
        folder = write_inputs(tmp_path / dir_name, deal_export=export)
        rows = collect_rows(jobs.deal_win_model(spark, str(folder)))
        return {row["deal_id"]: row["win_probability"] for row in rows}

    base_scores = score_deals("one", 1, "won")
    perturbed_scores = score_deals("other", 5, "lost")
    assert base_scores == pytest.approx(perturbed_scores)
    assert base_scores["d10"] > 0.5 > base_scores["d11"]


@pytest.mark.parametrize("job", [jobs.deal_win_model, jobs.deal_amount_model])
@pytest.mark.parametrize(
    "received_at", [parse_utc("2024-01-01"), parse_utc("2025-02-01")]
)
def test_models_handle_zero_or_one_training_deal(spark, tmp_path, job, received_at):
    export = [
        make_version(1, deal("d1", status="won", amount=1), received_at),
        make_version(2, {"id": "d2"}),
    ]
    rows = collect_rows(job(spark, str(write_inputs(tmp_path, deal_export=export))))
    assert len(rows) == 2
    assert all(0 < list(row.values())[-1] <= 1 for row in rows)


def test_amount_model_estimates_every_deal(spark, folder):
    expected = {}
    for row in get_latest_versions(folder):
        amount = amount_of(
            get_field(parse_json(row["payload"]), "total_price", "amount")
        )
        expected[row["deal_id"]] = amount if amount and amount > 0 else None

    rows = collect_rows(jobs.deal_amount_model(spark, str(folder)))
    assert len(rows) == len(expected)
    assert {row["deal_id"]: row["amount"] for row in rows} == expected
    assert all((row["split"] == "missing") == (row["amount"] is None) for row in rows)
    assert all(0 < row["predicted_amount"] < math.inf for row in rows)


def test_amount_model_beats_median_baseline_on_test_split(spark, data_root):
    rows = collect_rows(jobs.deal_amount_model(spark, str(data_root / "sf0.01")))
    median = statistics.median(
        float(row["amount"]) for row in rows if row["split"] == "train"
    )
    test_pairs = [
        (r["predicted_amount"], float(r["amount"]))
        for r in rows
        if r["split"] == "test"
    ]
    log_mae = statistics.fmean(
        abs(math.log(estimate / amount)) for estimate, amount in test_pairs
    )
    assert log_mae <= 0.85 * statistics.fmean(
        abs(math.log(median / amount)) for _, amount in test_pairs
    )


def _split_products_by_training_date(folder):
    """Split each organization's products into train and test sets at the training cutoff."""
    deals = {row["id"]: row for row in read_table(folder, "stored_deals")}
    train_products = defaultdict(set)
    test_products = defaultdict(set)
    for deal_product in read_table(folder, "stored_deal_products"):
        row = deals.get(deal_product["deal_id"])
        if row and row["organization_id"] is not None:
            split = (
                train_products
                if row["created_at"] < recommendations.TRAIN_BEFORE
                else test_products
            )
            split[row["organization_id"]].add(deal_product["product_id"])
    return train_products, test_products


def test_recommendations_are_unseen_complete_and_ranked(spark, folder):
    train_products, _ = _split_products_by_training_date(folder)
    catalog = set().union(*train_products.values())
    recs_by_org = defaultdict(list)
    for row in collect_rows(
        jobs.product_recommendations(spark, str(folder)).orderBy("place")
    ):
        recs_by_org[row["organization_id"]].append(row)

    assert set(recs_by_org) <= set(train_products)
    for org_id, products in train_products.items():
        rows, unseen_products = recs_by_org[org_id], catalog - products
        assert [row["place"] for row in rows] == list(
            range(1, min(5, len(unseen_products)) + 1)
        )
        assert len({row["product_id"] for row in rows} & unseen_products) == len(rows)
        scores = [row["score"] for row in rows]
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendations_beat_popularity_baseline_on_test_split(spark, data_root):
    train_products, test_products = _split_products_by_training_date(
        data_root / "sf0.1"
    )
    popularity = Counter(
        product for products in train_products.values() for product in products
    )
    best_sellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline_hits = sum(
        len(
            test_products[org_id].intersection(
                [p for p in best_sellers if p not in products][:5]
            )
        )
        for org_id, products in train_products.items()
    )
    rows = collect_rows(jobs.product_recommendations(spark, str(data_root / "sf0.1")))
    assert (
        sum(row["product_id"] in test_products[row["organization_id"]] for row in rows)
        >= 1.5 * baseline_hits
    )


def test_amount_model_has_no_leakage_from_test_split(spark, tmp_path):
    def predict_amounts(dir_name, test_amount):
        versions = [
            make_version(
                1,
                deal("early", amount=100, product_ids=["p1"]),
                parse_utc("2024-12-31 23:59:59"),
            ),
            make_version(
                2,
                deal("early", amount=400, product_ids=["p1"]),
                parse_utc("2025-03-01"),
            ),
            make_version(3, deal("unpriced", amount=0), parse_utc("2024-06-01")),
            make_version(
                4,
                deal("later", amount=test_amount, product_ids=["p1"]),
                parse_utc("2025-01-01"),
            ),
        ]
        folder = str(write_inputs(tmp_path / dir_name, deal_export=versions))
        rows = collect_rows(jobs.deal_amount_model(spark, folder))
        return {
            row["deal_id"]: (row["split"], round(row["predicted_amount"]))
            for row in rows
        }

    expected = {
        "early": ("train", 400),
        "unpriced": ("missing", 400),
        "later": ("test", 400),
    }
    assert predict_amounts("cheap", 1) == predict_amounts("dear", 10**9) == expected
