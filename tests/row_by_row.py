"""Row-by-row Python reference implementation of the load logic, used to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from contextlib import suppress
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

_DECIMAL_CONTEXT = Context(prec=38, rounding=ROUND_HALF_UP)


class RunEnded(Exception):
    pass


class JsonNumberLiteral(Decimal):
    """A JSON number with a fraction or exponent that preserves its original text."""

    def __init__(self, text: str):
        self._text = text

    def __str__(self) -> str:
        return self._text


def read_table(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def parse_json(text):
    """Parse JSON without losing numeric precision. Return None for invalid JSON."""
    try:
        return json.loads(text, parse_float=JsonNumberLiteral, parse_constant=int)
    except (TypeError, ValueError):
        return None


def json_equal(left, right) -> bool:
    """Compare JSON values recursively. Unlike Python's ==, treat true and 1 as different."""
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            json_equal(left[k], right[k]) for k in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(json_equal, left, right))
    return isinstance(left, bool) == isinstance(right, bool) and left == right


def get_path_value(record, path: str):
    for name in path.split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return record


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return (
        str(value)
        if isinstance(value, Decimal)
        else json.dumps(value, separators=(",", ":"))
    )


def get_field(record, *paths):
    texts = (as_text(get_path_value(record, path)) for path in paths)
    return next((text for text in texts if text is not None), None)


def get_truthy_field(record, *paths):
    return get_field(
        record,
        next((path for path in paths if get_path_value(record, path)), paths[-1]),
    )


def elements(record, path) -> list:
    value = get_path_value(record, path)
    return [as_text(item) for item in value] if isinstance(value, list) else []


def parse_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def amount_of(text):
    try:
        amount = _DECIMAL_CONTEXT.quantize(Decimal(text), Decimal("0.000001"))
    except (TypeError, InvalidOperation):
        return None
    return amount if amount.is_finite() else None


def parse_boolean(text):
    token = text.strip().lower()
    if (
        token in ("1", "on")
        or token
        and ("true".startswith(token) or "yes".startswith(token))
    ):
        return True
    if (
        token in ("0", "of", "off")
        or token
        and ("false".startswith(token) or "no".startswith(token))
    ):
        return False
    return None


def parse_int32(text):
    is_integer = re.fullmatch(r"\s*[+-]?\d+\s*", text)
    return int(text) if is_integer and -(2**31) <= int(text) < 2**31 else None


def convert_or_raise(convert, text, default=None):
    if text is None:
        return default
    if convert(text) is None:
        raise RunEnded(text)
    return convert(text)


def _read_request(pages: dict, skip_missing_ids: bool):
    """Return the (page_no, pos, record) tuples of a paginated request, or None if it failed."""
    records = []
    for page_no in count(1):
        page = pages.get(page_no)
        body = parse_json(page["body"]) if page and page["error"] is None else None
        if not isinstance(body, (dict, list)):
            return None
        items = body if isinstance(body, list) else body.get("data")
        for pos, record in enumerate(items if isinstance(items, list) else []):
            if get_field(record, "id") is not None:
                records.append((page_no, pos, record))
            elif not skip_missing_ids:
                return None
        if not get_path_value(body, "links.next"):
            return records


def scan(pages: list[dict]) -> dict:
    """Map (run_at, resource, scope) to ordered (shard, page_no, pos, record), or None if failed."""
    pages_by_listing = defaultdict(lambda: defaultdict(dict))
    for page in pages:
        listing_key = page["run_at"], page["resource"], page["scope"]
        pages_by_listing[listing_key][page["shard"]][page["page_no"]] = page
    listings = {}
    for listing_key, shards in pages_by_listing.items():
        skip_missing_ids = listing_key[1] == "deal_products"
        requests = {
            n: _read_request(shards[n], skip_missing_ids) for n in sorted(shards)
        }
        is_valid = None not in requests.values()
        listings[listing_key] = (
            [(n, *r) for n in requests for r in requests[n]] if is_valid else None
        )
    return listings


def get_latest_versions(folder: Path) -> list[dict]:
    by_seq = sorted(read_table(folder, "deal_export"), key=lambda row: row["seq"])
    return list({row["deal_id"]: row for row in by_seq}.values())


def make_raw_deal(deal_id, record, synced_at) -> dict:
    return {
        "id": deal_id,
        "payload": record,
        "synced_at": synced_at,
        "updated_at": parse_timestamp(get_field(record, "updated_at")),
        "status": get_field(record, "status"),
        "pipeline_id": get_truthy_field(
            record, "pipeline_id", "deal_pipeline.id", "pipeline.id"
        ),
        "stage_id": get_truthy_field(
            record, "stage_id", "deal_stage.id", "deal_stage_id"
        ),
        "owner_id": get_truthy_field(record, "user_id", "user.id", "owner.id"),
    }


def with_parsed_payloads(rows: list[dict]) -> list[dict]:
    return [
        row | {"payload": parse_json(row["payload"])} if "payload" in row else row
        for row in rows
    ]


class ModelWarehouse:
    """In-memory reference warehouse that maps each real table name to a dict of rows by key."""

    def __init__(self, folder: Path, seeded: bool = True):
        self.listings = scan(read_table(folder, "landed_pages"))
        self.run_times = sorted({run_at for run_at, _, _ in self.listings})
        self.tables = defaultdict(dict)
        self.log = read_table(folder, "sync_log") if seeded else []
        if seeded:
            self._seed(folder)

    def _seed(self, folder: Path) -> None:
        for name in (
            "users",
            "products",
            "organizations",
            "contacts",
            "stages",
            "deals",
        ):
            rows = with_parsed_payloads(read_table(folder, f"raw_{name}"))
            self.tables[f"raw_{name}"] = {row["id"]: row for row in rows}
        self.tables["raw_pipeline_stages"] = self.tables.pop("raw_stages")
        for row in with_parsed_payloads(read_table(folder, "raw_lookups")):
            self.tables[f"raw_{row['resource']}"][row["id"]] = row
        self.tables["deals"] = {
            row["id"]: row for row in read_table(folder, "stored_deals")
        }
        for row in read_table(folder, "stored_deal_products"):
            self.tables["deal_products"][row["deal_id"], row["product_id"]] = row

    def rows(self, table) -> list[dict]:
        return [
            {c: row[c] for c in table.columns}
            for row in self.tables[table.name].values()
        ]

    def records(self, run_at, resource, scope) -> list[dict]:
        listing = self.listings.get((run_at, resource, scope), [])
        if listing is None and resource not in ("pipeline_stages", "deal_products"):
            raise RunEnded(resource)
        return [record for *_, record in listing or []]

    def _store(self, table, record, run_at, **extra_columns) -> None:
        record_id = get_field(record, "id")
        updated_at = parse_timestamp(get_field(record, "updated_at"))
        row = {
            "id": record_id,
            "payload": record,
            "synced_at": run_at,
            "updated_at": updated_at,
        }
        self.tables[table][record_id] = row | extra_columns

    def _type(self, table, raw_rows, **extractors) -> None:
        extractors["name"] = lambda record: get_field(record, "name")
        self.tables[table] = {
            row["id"]: row
            | {name: extract(row["payload"]) for name, extract in extractors.items()}
            for row in raw_rows
        }

    def _load_snapshot(self, run_at, resource, **extractors) -> None:
        for record in self.records(run_at, resource, "all"):
            self._store(f"raw_{resource}", record, run_at)
        self._type(resource, self.tables[f"raw_{resource}"].values(), **extractors)

    def load_deals(self, run_at) -> None:
        for scope in ("won", "ongoing"):
            for record in self.records(run_at, "deals", scope):
                deal_id = get_field(record, "id")
                self.tables["raw_deals"][deal_id] = make_raw_deal(
                    deal_id, record, run_at
                )

    def _load_funnels_and_stages(self, run_at) -> None:
        def make_position_extractor(*paths):
            return lambda record: convert_or_raise(
                parse_int32, get_field(record, *paths), 0
            )

        for pipeline in self.records(run_at, "pipelines", "all"):
            for stage in self.records(
                run_at, "pipeline_stages", get_field(pipeline, "id")
            ):
                self._store(
                    "raw_pipeline_stages",
                    stage,
                    run_at,
                    pipeline_id=get_field(pipeline, "id"),
                )
        self._load_snapshot(
            run_at, "pipelines", position=make_position_extractor("order")
        )
        stages = self.tables["raw_pipeline_stages"].values()
        self._type(
            "pipeline_stages",
            [
                stage
                for stage in stages
                if stage["pipeline_id"] in self.tables["pipelines"]
            ],
            position=make_position_extractor("order", "step_id", "index"),
        )

    def _fact_row(self, deal_id, record):
        def resolve_foreign_key(table, *paths):
            return (
                get_field(record, *paths)
                if get_field(record, *paths) in self.tables[table]
                else None
            )

        stage = self.tables["pipeline_stages"].get(
            get_field(record, "stage_id", "deal_stage.id")
        )
        if not stage or stage["pipeline_id"] != get_field(
            record, "pipeline_id", "deal_pipeline.id"
        ):
            return None
        if not get_field(record, "created_at") or not get_field(record, "updated_at"):
            return None
        return {
            "id": deal_id,
            "name": get_field(record, "name"),
            "status": get_field(record, "status"),
            "pipeline_id": stage["pipeline_id"],
            "stage_id": stage["id"],
            "owner_id": resolve_foreign_key(
                "users", "owner_id", "user_id", "user.id", "owner.id"
            ),
            "won_at": convert_or_raise(
                parse_timestamp, get_field(record, "closed_at", "win_time") or None
            ),
            "created_at": convert_or_raise(
                parse_timestamp, get_field(record, "created_at")
            ),
            "updated_at": convert_or_raise(
                parse_timestamp, get_field(record, "updated_at")
            ),
            "amount": convert_or_raise(
                amount_of, get_field(record, "total_price", "amount") or None
            ),
            "source_id": resolve_foreign_key("sources", "source_id"),
            "campaign_id": resolve_foreign_key("campaigns", "campaign_id"),
            "organization_id": resolve_foreign_key("organizations", "organization_id"),
        }

    def _link(self, run_at) -> None:
        tables = self.tables
        tables["deal_contacts"] = {
            (deal_id, contact_id): {"deal_id": deal_id, "contact_id": contact_id}
            for deal_id, row in tables["raw_deals"].items()
            for contact_id in elements(row["payload"], "contact_ids")
            if deal_id in tables["deals"] and contact_id in tables["contacts"]
        }
        tables["raw_deal_products"] = {}
        for product_id in tables["products"]:
            for record in self.records(run_at, "deal_products", product_id):
                row = {
                    "deal_id": get_field(record, "id"),
                    "product_id": product_id,
                    "synced_at": run_at,
                }
                tables["raw_deal_products"][row["deal_id"], product_id] = row
                if row["deal_id"] in tables["deals"]:
                    tables["deal_products"][row["deal_id"], product_id] = row

    def _refresh_metrics(self) -> None:
        groups = defaultdict(list)
        for deal in self.tables["deals"].values():
            month = (
                (deal["won_at"] or deal["created_at"]).astimezone(UTC).isoformat()[:7]
            )
            groups[deal["pipeline_id"], deal["stage_id"], deal["status"], month].append(
                deal
            )
        self.tables["deal_metrics"] = {}
        for key, deals in groups.items():
            amounts = [deal["amount"] for deal in deals if deal["amount"] is not None]
            self.tables["deal_metrics"][key] = {
                **dict(zip(("pipeline_id", "stage_id", "status", "month"), key)),
                "pipeline_name": self.tables["pipelines"].get(key[0], {}).get("name"),
                "stage_name": self.tables["pipeline_stages"]
                .get(key[1], {})
                .get("name"),
                "deal_count": len(deals),
                "total_amount": sum(amounts) if amounts else None,
            }

    def _run(self, run_at) -> None:
        def is_active(record):
            return convert_or_raise(
                parse_boolean, get_field(record, "active", "is_active"), True
            )

        self._load_snapshot(run_at, "users", is_active=is_active)
        for resource in ("products", "sources", "campaigns", "organizations"):
            self._load_snapshot(run_at, resource)
        self._load_snapshot(
            run_at, "contacts", job_title=lambda r: get_field(r, "job_title") or None
        )
        self.load_deals(run_at)
        self._load_funnels_and_stages(run_at)
        raw_deals = self.tables["raw_deals"].values()
        rows = [self._fact_row(row["id"], row["payload"]) for row in raw_deals]
        self.tables["deals"].update((row["id"], row) for row in rows if row)
        self._link(run_at)
        self._refresh_metrics()

    def sync(self) -> list[dict]:
        """Process all runs not yet in the sync log and return the state after each one."""
        worker_log = [row for row in self.log if row["source"] == "worker"]
        successful_runs = [
            row["last_synced_at"] for row in worker_log if row["status"] == "ok"
        ]
        states = []
        for run_at in sorted(
            set(self.run_times) - {row["last_synced_at"] for row in worker_log}
        ):
            try:
                self._run(run_at)
                successful_runs.append(run_at)
            except RunEnded:
                pass
            states.append(
                {
                    "source": "worker",
                    "last_synced_at": run_at,
                    "status": "ok" if run_at in successful_runs else "error",
                    "watermark": max(successful_runs, default=None),
                    "raw_deal_count": len(self.tables["raw_deals"]),
                    "deal_count": len(self.tables["deals"]),
                    "deal_product_count": len(self.tables["deal_products"]),
                }
            )
        return states

    def deals_with_pair_counts(self) -> list[dict]:
        counts = defaultdict(lambda: {"contact_count": 0, "product_count": 0})
        for entity in ("contact", "product"):
            for deal_id, _ in self.tables[f"deal_{entity}s"]:
                counts[deal_id][f"{entity}_count"] += 1
        return [row | counts[deal_id] for deal_id, row in self.tables["deals"].items()]

    def merge_dimensions(self, run_at) -> None:
        """Upsert a run's successful dimension listings, ignoring value conversion errors."""
        for resource in ("users", "sources", "campaigns", "organizations", "pipelines"):
            with suppress(RunEnded):
                self._load_snapshot(run_at, resource)
        with suppress(RunEnded):
            self._load_funnels_and_stages(run_at)
        stages = self.tables["raw_pipeline_stages"].values()
        self._type(
            "pipeline_stages",
            [s for s in stages if s["pipeline_id"] in self.tables["pipelines"]],
        )


def replay_deal_repairs(folder: Path) -> list[dict]:
    """Replay runs and deal versions chronologically, retrying pending versions after each run."""
    model, pending, accepted = ModelWarehouse(folder), [], []
    model.merge_dimensions(None)

    def try_accept(version, released_at) -> bool:
        with suppress(RunEnded):
            if row := model._fact_row(version["deal_id"], version["payload"]):
                accepted.append(
                    (version, row | {"seq": version["seq"], "released_at": released_at})
                )
                return True
        return False

    versions = with_parsed_payloads(read_table(folder, "deal_export"))
    events = [(run_at, None) for run_at in model.run_times] + [
        (v["received_at"], v) for v in versions
    ]
    for event_time, version in sorted(events, key=lambda event: event[0]):
        if version is None:
            model.merge_dimensions(event_time)
            pending = [v for v in pending if not try_accept(v, event_time)]
        elif not try_accept(version, None):
            pending.append(version)

    foreign_keys = {
        "owner_id": ("users", "owner_id", "user_id", "user.id", "owner.id"),
        **{
            f"{entity}_id": (f"{entity}s", f"{entity}_id")
            for entity in ("source", "campaign", "organization")
        },
    }
    facts_by_id = {}
    for version, row in sorted(accepted, key=lambda pair: pair[0]["seq"]):
        for column, (table, *paths) in foreign_keys.items():
            referenced_id = get_field(version["payload"], *paths)
            row[column] = (
                referenced_id if referenced_id in model.tables[table] else None
            )
        facts_by_id[row["id"]] = row
    return list(facts_by_id.values())


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def duplicate_organizations(folder: Path, max_distance: int) -> list[dict]:
    rows = with_parsed_payloads(read_table(folder, "raw_organizations"))
    names = {row["id"]: get_field(row["payload"], "name") for row in rows}
    normalized = {
        i: re.sub("[ \t\n\r]+", " ", (n or "").lower()).strip(" ")
        for i, n in names.items()
    }
    results = []
    for org_id, name in names.items():
        candidate_ids = (
            i
            for i in normalized
            if i != org_id and normalized[i] and normalized[org_id]
        )
        distances = (
            (_edit_distance(normalized[org_id], normalized[i]), i)
            for i in candidate_ids
        )
        matches = [match for match in distances if match[0] <= max_distance]
        best_match = dict(
            zip(("distance", "best_match_id"), min(matches, default=(None, None)))
        )
        results.append(
            {"organization_id": org_id, "name": name, "match_count": len(matches)}
            | best_match
        )
    return results
