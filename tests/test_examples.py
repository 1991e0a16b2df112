"""One small example per job, with hand-computed expected results. All records are synthetic."""

from datetime import date, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from funnelhouse import jobs
from tests.building import (
    ABSENT,
    KNOWN_DIMENSIONS,
    RUNS,
    STORED_AT,
    parse_utc,
    deal,
    log_row,
    page,
    raw,
    make_version,
    write_inputs,
)
from tests.comparing import assert_same_rows, collect_rows

FIRST, SECOND, THIRD = RUNS[:3]
JAN, FEB, MAR, APR = (parse_utc(f"2024-0{month}-01") for month in range(1, 5))


class Example(NamedTuple):
    """Input tables (on top of the known dimensions), columns to compare and all expected rows."""

    inputs: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def make_fact_row(
    deal_id: str, status: str = "ongoing", amount: int | None = None, **overrides
) -> dict:
    """Build the fact table row for the `deal` record with the same id."""
    timestamps = {
        "created_at": parse_utc("2024-01-01"),
        "updated_at": parse_utc("2024-01-02"),
    }
    return deal(
        deal_id,
        status=status,
        amount=amount and Decimal(amount),
        **timestamps | overrides,
    )


def make_deal_product_rows(*pairs: str) -> list[dict]:
    return [dict(zip(("deal_id", "product_id"), pair.split())) for pair in pairs]


def listing(resource: str, scope: str, run_at, ids: str | None, **place) -> dict:
    """Build a page of records from space-separated ids, or a failed page if `ids` is None."""
    records = None if ids is None else [{"id": record_id} for record_id in ids.split()]
    return page(resource, records, scope, run_at, **place)


def export(*records: dict) -> list[dict]:
    """Build export versions with `seq` starting at 1, duplicating each to simulate redelivery."""
    return [make_version(seq, record) for seq, record in enumerate(records, 1)] * 2


def make_snapshot_example(resource: str, table: str) -> Example:
    """Build a case: the latest record is kept, failed listings are skipped, ids 7 and 7.0 differ."""
    stored = [
        raw({"id": record_id, "name": "stored"}, resource=resource)
        for record_id in ("stays", "7")
    ]
    pages = [
        page(
            resource,
            '[{"id": 7, "name": "a"}, {"id": 7, "name": ""}, {"id": 7.0, "name": 1.50}]',
        ),
        page(resource, [{"id": "stays", "name": "never"}], run_at=SECOND),
        page(resource, None, run_at=SECOND, shard=1),
    ]
    expected = [
        ("stays", "stored", STORED_AT),
        ("7", "", FIRST),
        ("7.0", "1.50", FIRST),
    ]
    return Example(
        {table: stored, "landed_pages": pages}, "id name synced_at", expected
    )


PRODUCT_LISTING_INPUTS = {
    "stored_deals": [make_fact_row("d1"), make_fact_row("d2"), make_fact_row("d3")],
    "stored_deal_products": make_deal_product_rows("d1 p1", "d3 p2", "d3 gone"),
    "landed_pages": [
        listing("deal_products", "p1", FIRST, "d2 d2 unknown"),
        listing("deal_products", "p2", FIRST, "d3"),
        listing("deal_products", "p1", SECOND, "d3"),
        listing("deal_products", "p2", SECOND, None),
        listing("deal_products", "gone", SECOND, "d1"),
        listing("pipelines", "all", SECOND, "pl1"),
    ],
}
DEAL_FEED_INPUTS = {
    "stored_deals": [
        make_fact_row("d1"),
        make_fact_row("d2"),
        make_fact_row("d3"),
        make_fact_row("d4"),
        make_fact_row("d5", "won"),
    ],
    "deal_export": export(deal("d3"), deal("d3", status="lost")),
    "landed_pages": [
        listing("deals", "won", FIRST, "d1"),
        *[listing("deals", "ongoing", FIRST, "d1 d3 d3")] * 2,
        listing("deals", "ongoing", FIRST, "stray", page_no=2),
        listing("deals", "ongoing", SECOND, "d2"),
        listing("deals", "ongoing", SECOND, "", shard=4),
        listing("deals", "ongoing", THIRD, None),
    ],
}
USER_LISTING_INPUTS = {
    "landed_pages": [
        page("users", [{"id": "u1"}]),
        page("users", [{"id": "u2", "name": "Two"}, {"id": 3}], run_at=SECOND),
        page("users", None, run_at=THIRD),
    ]
}
SALES_INPUTS = {
    "raw_users": [raw({"id": "u1", "name": "Una"})],
    "raw_organizations": [raw({"id": "o1", "name": " One "})],
    "raw_contacts": [
        raw({"id": i, "job_title": t}) for i, t in zip("abc", ("CEO", "CEO", ""))
    ],
    "raw_deals": [
        raw(deal("d1", contact_ids=["a", "b", "c"])),
        raw(deal("d4", contact_ids=["a"])),
    ],
    "stored_deal_products": make_deal_product_rows(
        "d1 p1", "d1 p2", "d1 gone", "d2 p1", "d4 p1"
    ),
    "stored_deals": [
        make_fact_row("d1", "won", 60, won_at=JAN, owner_id="u2", organization_id="o1"),
        make_fact_row("d2", "won", 60, won_at=JAN, owner_id="u1", organization_id="o2"),
        make_fact_row(
            "d3", "won", None, won_at=MAR, owner_id="u1", organization_id="o1"
        ),
        make_fact_row("d4", "ongoing", 5, won_at=APR, organization_id="o3"),
        make_fact_row("d5", "ongoing", None, updated_at=parse_utc("2024-01-09")),
    ],
}
DEAL_HISTORY_INPUTS = {
    "deal_export": export(
        deal("d1", updated_at="2024-01-01", amount=10, product_ids=["p2"]),
        deal("d1", updated_at="2024-04-01", stage_id="st2", status="won"),
        deal("d1", updated_at="2024-03-01", stage_id="st2", amount="x"),
        deal(
            "d1",
            updated_at="2024-02-01",
            amount=20,
            product_ids=["p1", "p1", None, "gone"],
        ),
        deal("d2", updated_at="soon", product_ids="p1"),
    )
}
RUN_LOG_INPUTS = {
    "sync_log": [
        log_row(JAN, "error"),
        log_row(FEB, "error"),
        log_row(FEB),
        *[log_row(MAR, "error")] * 2,
        log_row(MAR + timedelta(hours=1), "error"),
        log_row(APR),
    ]
}
LATE_CHANGE_INPUTS = RUN_LOG_INPUTS | {
    "deal_export": [
        make_version(
            1, deal("d1", status="won", updated_at="2024-01-31T22:59:59Z"), APR
        ),
        make_version(
            2, deal("d1", status="won", updated_at="2024-01-31T23:00:00Z"), APR
        ),
        make_version(3, deal("d2", status="won", updated_at="2020-01-01"), FEB),
        make_version(4, deal("d3", updated_at="2020-01-01"), APR),
    ]
}
RAW_DEAL_INPUTS = {
    "stored_deals": [make_fact_row("same"), make_fact_row("changed", amount=1)],
    "raw_deals": [
        raw(
            deal("same", owner_id="U1", source_id=""), pipeline_id="pl1", stage_id="st1"
        ),
        raw(
            deal("changed", status="won", amount="2"), pipeline_id="pl1", stage_id="st1"
        ),
        raw(deal("new", contact_ids=[7, 8, 8]), pipeline_id="pl1", stage_id="st1"),
        raw(deal("waits", stage_id="late", contact_ids=["8"]), pipeline_id="pl1"),
    ],
    "landed_pages": [
        listing("users", "all", FIRST, "U1"),
        listing("pipelines", "all", FIRST, "pl1"),
        listing("pipeline_stages", "pl1", FIRST, "late"),
    ],
}

EXAMPLES = {
    "sync_users": make_snapshot_example("users", "raw_users"),
    "sync_products": make_snapshot_example("products", "raw_products"),
    "sync_organizations": make_snapshot_example("organizations", "raw_organizations"),
    "sync_contacts": make_snapshot_example("contacts", "raw_contacts"),
    "sync_sources": make_snapshot_example("sources", "raw_lookups"),
    "sync_campaigns": make_snapshot_example("campaigns", "raw_lookups"),
    "sync_funnels": make_snapshot_example("pipelines", "raw_lookups"),
    "sync_deal_products": Example(
        PRODUCT_LISTING_INPUTS,
        "deal_id product_id in_raw",
        [("d1", "p1", False), ("d2", "p1", False), ("d3", "p1", True)]
        + [("d3", "p2", False), ("d3", "gone", False)],
    ),
    "prune_deal_products": Example(
        PRODUCT_LISTING_INPUTS,
        "deal_id product_id change",
        [("d1", "p1", "removed"), ("d3", "p1", "added")]
        + [("d3", "p2", "kept"), ("d3", "gone", "kept")],
    ),
    "scan_product_deals": Example(
        PRODUCT_LISTING_INPUTS,
        "product_id deal_id last_run_at",
        [
            ("p1", "d2", FIRST),
            ("p1", "unknown", FIRST),
            ("p1", "d3", SECOND),
            ("p2", "d3", FIRST),
        ],
    ),
    "count_children": Example(
        PRODUCT_LISTING_INPUTS,
        "run_at parent_id child_count",
        [(FIRST, "p1", 3), (FIRST, "p2", 1), (FIRST, None, 4), (FIRST, None, 0)]
        + [(SECOND, "p1", 1), (SECOND, None, 1), (SECOND, "pl1", 0), (SECOND, None, 0)],
    ),
    "count_loaded_rows": Example(
        DEAL_FEED_INPUTS,
        "run_at scope page_count record_count id_count",
        [
            (FIRST, "won", 1, 1, 1),
            (FIRST, "ongoing", 1, 3, 2),
            (SECOND, "ongoing", 2, 1, 1),
        ],
    ),
    "union_deal_feeds": Example(
        DEAL_FEED_INPUTS,
        "deal_id scope arrival_count",
        [("d1", "ongoing", 2), ("d3", "ongoing", 2), ("d2", "ongoing", 1)],
    ),
    "stale_ongoing_deals": Example(
        DEAL_FEED_INPUTS,
        "id checked_at export_status",
        [("d3", SECOND, "lost"), ("d4", SECOND, None)],
    ),
    "scan_resources": Example(
        USER_LISTING_INPUTS, "id name", [("u2", "Two"), ("3", None)]
    ),
    "vanished_records": Example(
        USER_LISTING_INPUTS, "resource id checked_at", [("users", "u1", SECOND)]
    ),
    "payload_schema_drift": Example(
        USER_LISTING_INPUTS,
        "run_at member_name json_type share is_new",
        [(FIRST, "id", "string", 1.0, False), (SECOND, "id", "string", 0.5, False)]
        + [(SECOND, "id", "number", 0.5, True), (SECOND, "name", "string", 0.5, True)],
    ),
    "normalize_products": Example(
        SALES_INPUTS, "id name", [("p1", None), ("p2", None)]
    ),
    "normalize_organizations": Example(SALES_INPUTS, "id name", [("o1", " One ")]),
    "normalize_contacts": Example(
        SALES_INPUTS, "id job_title", [("a", "CEO"), ("b", "CEO"), ("c", None)]
    ),
    "won_revenue_rolling": Example(
        SALES_INPUTS,
        "month won_count won_amount rolling_count rolling_amount",
        [
            ("2024-01", 2, 120, 2, 120),
            ("2024-02", 0, 0, 2, 120),
            ("2024-03", 1, 0, 3, 120),
        ],
    ),
    "owner_leaderboard": Example(
        SALES_INPUTS,
        "month place owner_name won_amount",
        [("2024-01", 1, "Una", 60), ("2024-01", 2, None, 60), ("2024-03", 1, "Una", 0)],
    ),
    "organization_revenue_ranking": Example(
        SALES_INPUTS,
        "organization_id won_count last_won_at place running_share",
        [("o1", 2, MAR, 1, 0.5), ("o2", 1, JAN, 2, 1.0)],
    ),
    "product_revenue": Example(
        SALES_INPUTS,
        "product_id deal_count won_count won_amount allocated_amount",
        [("p1", 3, 2, 120, 90.0), ("p2", 1, 1, 60, 30.0)],
    ),
    "job_title_deals": Example(
        SALES_INPUTS,
        "job_title contact_count deal_count won_count won_amount",
        [("CEO", 2, 2, 1, 60), (None, 1, 1, 1, 60)],
    ),
    "deal_report_wide": Example(
        SALES_INPUTS,
        "id owner_name organization_name product_count",
        [("d1", None, " One ", 3), ("d2", "Una", None, 1), ("d3", "Una", " One ", 0)]
        + [("d4", None, None, 1), ("d5", None, None, 0)],
    ),
    "open_deal_aging": Example(
        SALES_INPUTS,
        "idle_from_days deal_count total_amount",
        [(7, 1, 5), (0, 1, None)],
    ),
    "check_integrity": Example(
        SALES_INPUTS,
        "key_name row_count broken_count first_broken_id",
        [
            (key, 5, 0, None)
            for key in ("pipeline_id", "stage_id", "placement", "deal_id")
        ]
        + [
            ("owner_id", 3, 1, "u2"),
            ("organization_id", 4, 2, "o2"),
            ("product_id", 5, 1, "gone"),
        ],
    ),
    "deal_stage_history": Example(
        DEAL_HISTORY_INPUTS,
        "period_no stage_id status valid_from valid_to version_count",
        [(1, "st1", "ongoing", JAN, MAR, 2), (2, "st2", "ongoing", MAR, APR, 1)]
        + [(3, "st2", "won", APR, None, 1)],
    ),
    "stage_conversion": Example(
        DEAL_HISTORY_INPUTS,
        "from_stage_id to_stage_id to_status share mean_days",
        [("st1", "st2", "ongoing", 1.0, 60.0), ("st2", "st2", "won", 1.0, 31.0)],
    ),
    "open_deals_month_end": Example(
        DEAL_HISTORY_INPUTS,
        "month open_amount",
        [("2024-01", 10), ("2024-02", 20), ("2024-03", None)],
    ),
    "out_of_order_overwrites": Example(
        DEAL_HISTORY_INPUTS,
        "seq newest_before is_current",
        [(3, APR, False), (4, APR, True)],
    ),
    "order_deal_feed": Example(
        DEAL_HISTORY_INPUTS,
        "page_no pos deal_id updated_at",
        [(1, 0, "d1", FEB), (1, 1, "d2", None)],
    ),
    "select_deals_by_product": Example(
        DEAL_HISTORY_INPUTS, "product_id deal_id", [("p1", "d1")]
    ),
    "sync_deal_products_from_export": Example(
        DEAL_HISTORY_INPUTS
        | {
            "stored_deals": [make_fact_row("d1")],
            "stored_deal_products": make_deal_product_rows("d9 p2"),
        },
        "deal_id product_id",
        [("d1", "p1"), ("d9", "p2")],
    ),
    "last_successful_run": Example(
        RUN_LOG_INPUTS, "last_ok_at failed_since", [(APR, 0)]
    ),
    "sync_outages": Example(
        RUN_LOG_INPUTS,
        "first_failed_at failed_count watermark recovered_at",
        [(JAN, 1, None, FEB), (MAR, 2, FEB, APR)],
    ),
    "run_health_daily": Example(
        RUN_LOG_INPUTS,
        "run_date run_count failed_count max_gap_seconds",
        [(date(2024, 1, 1), 1, 1, None), (date(2024, 2, 1), 1, 0, None)]
        + [(date(2024, 3, 1), 2, 2, None), (date(2024, 4, 1), 1, 0, 60 * 86_400)],
    ),
    "advance_watermark": Example(
        RUN_LOG_INPUTS,
        "is_ok watermark_after",
        [(False, None), (True, FEB), (False, FEB), (False, FEB), (True, APR)],
    ),
    "missed_late_changes": Example(
        LATE_CHANGE_INPUTS,
        "seq fetch_since is_current",
        [(1, parse_utc("2024-01-31 23:00"), False)],
    ),
    "late_data_overlap": Example(
        LATE_CHANGE_INPUTS,
        "overlap_hours missed_count",
        [(0, 2), (1, 1), (6, 0), (24, 0), (168, 0), (720, 0)],
    ),
    "rejected_deals": Example(
        RAW_DEAL_INPUTS, "id reason", [("waits", "unknown_stage")]
    ),
    "dangling_references": Example(
        RAW_DEAL_INPUTS,
        "kind missing_id deal_count first_deal_id",
        [("owner", "U1", 1, "same"), ("contact", "8", 2, "new")],
    ),
    "deal_fact_changes": Example(
        RAW_DEAL_INPUTS,
        "id change changed_columns old_amount new_amount",
        [
            ("changed", "update", "amount,status", 1, 2),
            ("new", "insert", None, None, None),
        ],
    ),
    "promoted_key_mismatches": Example(
        RAW_DEAL_INPUTS,
        "id key_name promoted_value payload_value",
        [("same", "owner_id", None, "U1"), ("waits", "stage_id", None, "late")],
    ),
    "late_dimension_repair": Example(
        RAW_DEAL_INPUTS,
        "deal_id repair resolved_id",
        [("same", "owner_id", "U1"), ("waits", "admitted", "late")],
    ),
    "account_groups": Example(
        {
            "raw_organizations": [raw({"id": f"o{number}"}) for number in range(1, 5)],
            "raw_deals": [
                raw(
                    deal(
                        f"d{number}", organization_id=f"o{number}", contact_ids=contacts
                    )
                )
                for number, contacts in enumerate(
                    (["ghost"], ["c1", "ghost"], ["c1", 7], ["7"]), 1
                )
            ],
        },
        "organization_id group_id group_size",
        [("o1", "o1", 1), ("o2", "o2", 3), ("o3", "o2", 3), ("o4", "o2", 3)],
    ),
    "select_won_window": Example(
        {
            "deal_export": export(
                deal("at the bound", status="won", win_time="2024-06-30", amount="1e1"),
                deal("hidden", status="won", closed_at="", win_time="2025-01-01"),
                deal("reopened", status="won", closed_at="2025-01-01"),
                deal("reopened", closed_at="2025-01-01"),
            )
        },
        "deal_id amount",
        [("at the bound", 10)],
    ),
    "fallback_field_usage": Example(
        {
            "deal_export": export(
                deal("d1", stage_id=ABSENT, user={"id": 1}, total_price="", amount=1)
            )
        },
        "target field empty_count hidden_count",
        [
            ("pipeline_id", "pipeline_id", 0, 0),
            ("stage_id", "none", 0, 0),
            ("won_at", "none", 0, 0),
        ]
        + [("owner_id", "user.id", 0, 0), ("amount", "total_price", 1, 1)],
    ),
    "unreadable_deal_values": Example(
        {
            "deal_export": export(
                deal("d1", amount="1,50"), deal("d2", total_price="0e40", amount="x")
            )
            + [make_version(3, deal("d3")) | {"payload": '{"win_time": 1700000000.50}'}]
        },
        "seq column_name bad_value would_fail",
        [(1, "amount", "1,50", True), (3, "won_at", "1700000000.50", False)],
    ),
    "deal_cohort_outcomes": Example(
        {
            "deal_export": export(
                deal(
                    "fast",
                    status="won",
                    created_at="2025-04-01",
                    closed_at="2025-05-01",
                ),
                deal(
                    "slow",
                    status="lost",
                    created_at="2025-04-02",
                    closed_at="2025-06-01",
                ),
                deal(
                    "backdated",
                    status="won",
                    created_at="2025-04-03",
                    closed_at="2025-04-02",
                ),
                deal("too young", created_at="2025-06-02"),
            )
        },
        "cohort horizon_days deal_count won_count lost_count win_rate mean_days_to_win",
        [("2025-04", 30, 3, 1, 0, 1 / 3, 30.0), ("2025-04", 90, 2, 1, 1, 0.5, 30.0)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_example(spark, name, with_its_siblings, tmp_path):
    def assert_job_output(job_name):
        inputs, columns, expected = EXAMPLES[job_name]
        input_dir = write_inputs(tmp_path / job_name, **KNOWN_DIMENSIONS | inputs)
        result_df = getattr(jobs, job_name)(spark, str(input_dir)).select(
            columns.split()
        )
        assert_same_rows(
            collect_rows(result_df),
            [dict(zip(columns.split(), row)) for row in expected],
        )

    with_its_siblings(assert_job_output)
