"""Tests for pagination and page parsing. The malformed response bodies are synthetic."""

import json
from random import Random

import pytest

from funnelhouse import jobs
from tests.building import RUNS, page, write_inputs
from tests.comparing import collect_rows
from tests.row_by_row import parse_json, json_equal


def make_page_with_next_link(*ids):
    return {"data": [{"id": record_id} for record_id in ids], "links": {"next": "more"}}


def make_last_page(*ids):
    return {"data": [{"id": record_id} for record_id in ids]}


# Maps each scope to its bodies by page number and the expected ids or (page_no, failure reason).
PAGINATION_CASES = {
    "stray behind the end": (
        {
            1: make_page_with_next_link("a"),
            2: make_last_page("b"),
            3: make_last_page("c"),
        },
        ["a", "b"],
    ),
    "stray below page one": ({0: "<html>", 1: make_last_page("a"), 5: None}, ["a"]),
    "empty page goes on": (
        {1: make_page_with_next_link(), 2: make_last_page("a", "a", 7)},
        ["a", "a", "7"],
    ),
    "bare array ends": ({1: [{"id": "a"}], 2: make_last_page("b")}, ["a"]),
    "null links end": (
        {1: make_last_page("a") | {"links": None}, 2: make_last_page("b")},
        ["a"],
    ),
    "zero link ends": (
        {1: make_last_page("a") | {"links": {"next": 0}}, 2: make_last_page("b")},
        ["a"],
    ),
    "text link goes on": (
        {1: make_last_page("a") | {"links": {"next": "0"}}, 2: make_last_page("b")},
        ["a", "b"],
    ),
    "empty object": ({1: {}}, []),
    "data is no array": ({1: {"data": {"id": "a"}}}, []),
    "no first page": ({2: make_last_page("a")}, (1, "missing_page")),
    "only page zero": ({0: make_last_page("a")}, (1, "missing_page")),
    "gap": ({1: make_page_with_next_link("a"), 3: "<html>"}, (2, "missing_page")),
    "no end": (
        {1: make_page_with_next_link("a"), 2: make_page_with_next_link("b")},
        (3, "missing_page"),
    ),
    "cut off": (
        {1: make_page_with_next_link("a"), 2: '{"data": [{"id": "b"}'},
        (2, "bad_body"),
    ),
    "trailing text": ({1: '{"data": []}] oops'}, (1, "bad_body")),
    "scalar": ({1: '"busy"'}, (1, "bad_body")),
    "json null": ({1: "null"}, (1, "bad_body")),
    "no body": ({1: None}, (1, "bad_body")),
    "record without id": ({1: make_last_page("a", None)}, (1, "missing_id")),
    "record is no object": ({1: ["a"]}, (1, "missing_id")),
}


def test_pagination_stops_at_last_page_or_first_error(spark, tmp_path):
    pages = [
        page("users", body, scope=scope, page_no=page_no)
        for scope, (bodies, _) in PAGINATION_CASES.items()
        for page_no, body in bodies.items()
    ]
    input_dir = str(write_inputs(tmp_path, landed_pages=pages * 2))

    outcomes = {scope: [] for scope in PAGINATION_CASES}
    for row in collect_rows(
        jobs.scan_pages(spark, input_dir).orderBy("page_no", "pos")
    ):
        outcomes[row["scope"]].append(row["id"])
    for row in collect_rows(jobs.scan_failed_scopes(spark, input_dir)):
        assert not outcomes[row["scope"]]
        outcomes[row["scope"]] = (row["page_no"], row["reason"])
    assert outcomes == {
        scope: expected for scope, (_, expected) in PAGINATION_CASES.items()
    }


def test_failed_shard_fails_only_its_own_listing(spark, tmp_path):
    pages = [
        page("users", make_last_page("a"), shard=0),
        page("users", make_last_page("b"), shard=7, error=""),
        page("users", make_last_page("c"), run_at=RUNS[1]),
    ]
    input_dir = str(write_inputs(tmp_path, landed_pages=pages))
    assert [row["id"] for row in collect_rows(jobs.scan_pages(spark, input_dir))] == [
        "c"
    ]
    [failure] = jobs.scan_failed_scopes(spark, input_dir).collect()
    assert (failure.shard, failure.reason, failure.error) == (7, "request_error", "")
    assert failure.ends_run


def test_product_listings_skip_records_without_id_and_preserve_positions(
    spark, tmp_path
):
    listing = page(
        "deal_products", [{"id": "d1"}, {}, "x", None, {"id": "d2"}], scope="p1"
    )
    records = collect_rows(
        jobs.scan_pages(spark, str(write_inputs(tmp_path, landed_pages=[listing])))
    )
    payloads_by_position = {row["pos"]: parse_json(row["payload"]) for row in records}
    assert payloads_by_position == {0: {"id": "d1"}, 4: {"id": "d2"}}


def test_payloads_preserve_unknown_fields_and_numeric_precision(spark, tmp_path):
    rng = Random(3)
    low_precision_numbers = [
        f"{rng.randrange(10**digits)}.{rng.randrange(10 ** (14 - digits)):0{14 - digits}d}"
        for digits in range(1, 14)
        for _ in range(2_000)
    ]
    edge_case_numbers = [
        "98765432109.876543",
        "1e400",
        "2e23",
        "1.2345678901234567890123E-5",
        "9" * 60,
        "0.1",
    ]
    records = [
        f'{{"id": "narrow", "n": [{", ".join(low_precision_numbers)}]}}',
        f'{{"id": "wide", "n": [{", ".join(edge_case_numbers)}], "text": "a \\" 1e400, 2e5"}}',
        '{"id": "odd", "": {"deep": [[{}]]}, "emoji": "🚚 \\ud83d\\ude9a \\u0000", "x": null}',
    ]
    pages = [page("users", f"[{record}]", shard=n) for n, record in enumerate(records)]
    rows = collect_rows(
        jobs.scan_pages(spark, str(write_inputs(tmp_path, landed_pages=pages)))
    )
    assert len(rows) == len(records)
    assert all(
        json_equal(parse_json(row["payload"]), parse_json(records[row["shard"]]))
        for row in rows
    )


def test_large_payload_with_high_precision_number_is_not_truncated(spark, tmp_path):
    notes = json.dumps(['line "1.50"\né ' * 20_000, *range(50_000)])
    record = f'{{"id": "d1", "notes": {notes}, "status": "ongoing", "amount": 98765432109.876543}}'
    existing_row = {"id": "d1", "payload": record.replace("109.876543", "109876543e-6")}
    input_dir = write_inputs(
        tmp_path,
        landed_pages=[page("deals", f"[{record}]", scope="ongoing")],
        raw_deals=[existing_row],
        deal_export=[{"seq": 1, "deal_id": "d1", "payload": record}],
    )

    [scanned_row] = collect_rows(jobs.scan_pages(spark, str(input_dir)))
    assert json_equal(parse_json(scanned_row["payload"]), parse_json(record))
    assert jobs.run_change_counts(spark, str(input_dir)).first().unchanged == 1
    amount = jobs.reconcile_export(spark, str(input_dir)).first().export_amount
    assert amount == parse_json(record)["amount"]


def test_reads_landed_pages_from_json_lines(spark, tmp_path):
    line = json.dumps(
        page("users", make_last_page("a")),
        default=lambda timestamp: timestamp.isoformat(),
    )
    (tmp_path / "landed_pages.jsonl").write_text(line + "\n")
    [record] = collect_rows(jobs.scan_pages(spark, str(tmp_path)))
    assert (record["run_at"], record["id"]) == (RUNS[0], "a")

    (tmp_path / "landed_pages.jsonl").write_text(line[:-20] + "\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        jobs.scan_pages(spark, str(tmp_path))


def test_ids_and_payloads_preserve_number_formatting(spark, tmp_path):
    numbers = ["7", "7.0", "1e3", "12345678.50", "0.00010", "-0", "2.5"]
    records = {number: f'{{"id":{number},"name":{number}}}' for number in numbers}
    records["marked"] = '{"id":"marked","name":"\\u0000\\u00011","size":1e40}'
    pages = [
        page("users", f"[{payload}]", shard=n)
        for n, payload in enumerate(records.values())
    ]
    scanned_rows = collect_rows(
        jobs.scan_pages(spark, str(write_inputs(tmp_path, landed_pages=pages)))
    )
    assert {row["id"]: row["payload"] for row in scanned_rows} == records


def _exchanges_with_payloads(plan) -> list[str]:
    """Return the partitioning of each Exchange in a physical plan that shuffles payloads."""
    children = [plan.children().apply(index) for index in range(plan.children().size())]
    partitionings = [
        spec for child in children for spec in _exchanges_with_payloads(child)
    ]
    if plan.nodeName() == "Exchange" and "payload#" in plan.output().toString():
        partitionings.append(plan.outputPartitioning().toString())
    return partitionings


@pytest.mark.parametrize(
    "job, shuffles", [(jobs.scan_pages, 1), (jobs.vanished_records, 0)]
)
def test_payloads_are_never_shuffled_by_request(
    spark, messy_folder, like_a_cluster, job, shuffles
):
    plan = (
        job(spark, str(messy_folder))._jdf.queryExecution().executedPlan().initialPlan()
    )
    partitionings = _exchanges_with_payloads(plan)
    assert len(partitionings) == shuffles and all(
        spec.startswith("hashpartitioning(page_id") for spec in partitionings
    )
