"""Tests for the rules that normalize raw records into typed rows."""

from decimal import Decimal

import pytest

from funnelhouse import jobs
from funnelhouse.errors import ValueConversionError
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import open_warehouse
from tests.building import (
    ABSENT,
    KNOWN_DIMENSIONS,
    parse_utc,
    deal,
    page,
    raw,
    write_inputs,
)
from tests.comparing import collect_rows

WON_AT = "2024-03-01T10:00:00-03:00"

# Deal id -> (overrides of the default deal, expected column values in the fact table).
ACCEPTED_CASES = {
    "plain": ({}, {"owner_id": None, "won_at": None, "amount": None}),
    "nested placement": (
        {"stage_id": None, "deal_stage": {"id": "st1"}},
        {"pipeline_id": "pl1", "stage_id": "st1"},
    ),
    "owner in last spelling": ({"owner": {"id": "u1"}}, {"owner_id": "u1"}),
    "unknown owner hides known": (
        {"owner_id": "ghost", "user_id": "u1"},
        {"owner_id": None},
    ),
    "zero owner hides known": (
        {"user_id": 0, "owner": {"id": "u1"}},
        {"owner_id": None},
    ),
    "empty closing time hides": (
        {"closed_at": "", "win_time": WON_AT},
        {"won_at": None},
    ),
    "null closing time": (
        {"closed_at": None, "win_time": WON_AT},
        {"won_at": parse_utc("2024-03-01 13:00")},
    ),
    "empty price hides": ({"total_price": "", "amount": "1,50"}, {"amount": None}),
    "zero price": ({"total_price": 0, "amount": 5}, {"amount": Decimal(0)}),
}
REJECTED_CASES = {
    "third funnel spelling": (
        {"pipeline_id": ABSENT, "pipeline": {"id": "pl1"}},
        "no_pipeline_id",
    ),
    "third stage spelling": (
        {"stage_id": ABSENT, "deal_stage_id": "st1"},
        "no_stage_id",
    ),
    "empty funnel hides": (
        {"pipeline_id": "", "deal_pipeline": {"id": "pl1"}},
        "stage_mismatch",
    ),
    "stage of other funnel": (
        {"stage_id": "st2", "total_price": "1,50"},
        "stage_mismatch",
    ),
    "unknown stage": ({"stage_id": "ST1"}, "unknown_stage"),
    "empty creation time": ({"created_at": ""}, "no_created_at"),
    "no update time": ({"updated_at": ABSENT}, "no_updated_at"),
}


def test_deals_are_normalized_or_rejected(spark, tmp_path):
    deals = [
        raw(deal(name, **overrides))
        for name, (overrides, _) in (ACCEPTED_CASES | REJECTED_CASES).items()
    ]
    input_dir = str(write_inputs(tmp_path, raw_deals=deals, **KNOWN_DIMENSIONS))

    facts_by_id = {
        row["id"]: row for row in collect_rows(jobs.normalize_deals(spark, input_dir))
    }
    assert facts_by_id.keys() == ACCEPTED_CASES.keys()
    for name, (_, expected) in ACCEPTED_CASES.items():
        assert facts_by_id[name] == facts_by_id[name] | expected
    reasons = {
        row["id"]: row["reason"]
        for row in collect_rows(jobs.rejected_deals(spark, input_dir))
    }
    assert reasons == {name: reason for name, (_, reason) in REJECTED_CASES.items()}


def test_promoted_owner_ignores_owner_id_and_skips_falsy_values(spark, tmp_path):
    cases = {
        "flat owner is not read": ({"owner_id": "u1"}, None),
        "empty is passed over": ({"user_id": "", "user": {"id": "u1"}}, "u1"),
        "zero is passed over": ({"user_id": 0, "owner": {"id": "u1"}}, "u1"),
        "quoted zero counts": ({"user_id": "0", "owner": {"id": "u1"}}, "0"),
    }
    deals = [raw(deal(name, **overrides)) for name, (overrides, _) in cases.items()]
    rows = collect_rows(
        jobs.promote_deal_keys(spark, str(write_inputs(tmp_path, raw_deals=deals)))
    )
    assert {row["id"]: row["owner_id"] for row in rows} == {
        n: c[1] for n, c in cases.items()
    }


def test_unparseable_value_in_accepted_deal_aborts_fact_write(spark, tmp_path):
    deals = [raw(deal("good")), raw(deal("bad", total_price="1,50"))]
    input_dir = write_inputs(tmp_path / "in", raw_deals=deals, **KNOWN_DIMENSIONS)
    with pytest.raises(ValueConversionError, match='amount "1,50" in bad'):
        jobs.normalize_deals(spark, str(input_dir), str(tmp_path / "out"))
    assert not open_warehouse(spark, str(tmp_path / "out")).is_written(tables.DEALS)


def test_unparseable_flag_is_stored_raw_and_leaves_normalized_users_unchanged(
    spark, tmp_path
):
    landed_pages = [page("users", [{"id": "u2", "active": "", "is_active": True}])]
    input_dir = str(
        write_inputs(tmp_path / "in", landed_pages=landed_pages, **KNOWN_DIMENSIONS)
    )
    warehouse = open_warehouse(spark, str(tmp_path / "out"))
    jobs.normalize_users(spark, input_dir, warehouse.path)

    with pytest.raises(ValueConversionError, match="is_active"):
        jobs.sync_users(spark, input_dir, warehouse.path)
    assert warehouse.read(tables.RAW_USERS).count() == 2
    assert collect_rows(warehouse.read(tables.USERS)) == [
        {"id": "u1", "name": None, "is_active": True}
    ]


def test_position_is_validated_only_for_accepted_stages(spark, tmp_path):
    def sync_stage_positions(name, *stages):
        input_dir = write_inputs(
            tmp_path / name, **KNOWN_DIMENSIONS | {"raw_stages": list(stages)}
        )
        return dict(
            jobs.sync_funnel_stages(spark, str(input_dir))
            .select("id", "position")
            .collect()
        )

    assert sync_stage_positions(
        "readable",
        raw({"id": "first", "order": 0, "step_id": "x"}, pipeline_id="pl1"),
        raw({"id": "second", "step_id": "5", "index": 9}, pipeline_id="pl1"),
        raw({"id": "orphan", "order": "x"}, pipeline_id="ghost"),
    ) == {"first": 0, "second": 5}
    with pytest.raises(ValueConversionError, match="position"):
        sync_stage_positions(
            "unreadable", raw({"id": "kept", "order": ""}, pipeline_id="pl1")
        )


def test_deal_contacts_include_only_known_ids_from_arrays(spark, tmp_path):
    deals = [
        raw(deal("d1", contact_ids=["c1", "c1", "ghost", None, 7], total_price="1,50")),
        raw(deal("no array", contact_ids="c1")),
        raw(deal("rejected", contact_ids=["c1"], stage_id="ghost")),
    ]
    input_dir = str(write_inputs(tmp_path, raw_deals=deals, **KNOWN_DIMENSIONS))
    pairs = jobs.normalize_deal_contacts(spark, input_dir).collect()
    assert sorted(map(tuple, pairs)) == [("d1", "7"), ("d1", "c1")]
