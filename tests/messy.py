"""Generate small random tables that satisfy key constraints but otherwise contain dirty data.

All data is synthetic, and the malformed JSON is intentional.
"""

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.building import ABSENT, RUNS, STORED_AT, parse_utc, log_row, page

_IDS = {
    "users": ["u1", "u2", "u3", 0, "U1"],
    "products": ["p1", "p2", "p3", "p4", "p5", 7, "all"],
    "sources": ["s1", "s2", 7],
    "campaigns": ["m1", "m2", "s1", ""],
    "organizations": [f"o{n}" for n in range(12)] + ["c1", "é", "😀", "～"],
    "contacts": [f"c{n}" for n in range(60)] + [7, ""],
    "pipelines": ["pl1", "pl2", "pl3"],
    "pipeline_stages": ["st1", "st2", "st3", "st4", 5],
}
_DEAL_IDS = [f"d{n}" for n in range(45)]
_FUNNEL_BY_STAGE = {"st1": "pl1", "st2": "pl1", "st3": "pl2", "st4": "pl3", 5: "pl2"}
_STATUSES = ["ongoing"] * 5 + ["won"] * 4 + ["lost", "lost", "paused", "Won", "", None]
_INVALID_PAYLOADS = [
    "",
    "null",
    "[]",
    '"x"',
    '{"name": 1}}',
    '{"name": "cut',
    '{"name": 1, "user": {',
]
_DAYS = [
    "2023-05-31",
    "2023-12-31",
    "2024-02-29",
    "2024-06-30",
    "2025-05-31",
    "2025-07-01",
]


class _TableGenerator:
    def __init__(self, seed: int, fault_rate: float):
        self.random = Random(seed)
        self.fault_rate = fault_rate

    def pick(self, *choices):
        return self.random.choice(choices)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, values, probability=0.75) -> list:
        return [value for value in values if self.sometimes(probability)]

    def with_copies(self, rows: list) -> list:
        rows = rows + self.some(rows, 0.15)
        return self.random.sample(rows, len(rows))

    def instant(self):
        return parse_utc(self.pick(*_DAYS)) + timedelta(
            seconds=self.pick(0, 0, 0.5, 3600, 86399.999999)
        )

    def time_text(self, invalid_rate=0.0):
        if self.sometimes(invalid_rate):
            return self.pick(
                "31/02/2025", "2025-02-30T00:00:00Z", "2024", "now", 1700000000
            )
        if self.sometimes(0.08):
            return self.pick("", None, ABSENT)
        time_of_day = self.pick("00:00:00", "23:59:59.9999999", "22:30:00.25")
        day = self.pick(*_DAYS)
        return (
            day
            + self.pick("T", " ")
            + time_of_day
            + self.pick("Z", "", "-03:00", "+0530")
        )

    def amount(self, invalid_rate):
        if self.sometimes(invalid_rate):
            return self.pick("1,50", "NaN", "1e40", "12d", True)
        return self.pick(
            0, 5, -20.5, "1.25e3", "0.0000005", 1234.5678915, "", None, ABSENT, ABSENT
        )

    def key(self, resource):
        return self.pick(*_IDS[resource] * 3, "ghost", "", "0", False, None, ABSENT)

    def id_list(self, resource):
        if self.sometimes(0.2):
            return self.pick(ABSENT, None, {}, _IDS[resource][0])
        return self.random.choices(
            [*_IDS[resource], "ghost", None], k=self.pick(0, 1, 2, 4)
        )

    def spell(self, record, value, *paths):
        """Set the value at a random alias path, sometimes adding a falsy value at another."""
        falsy_entry = self.pick(*paths), self.pick("", 0, [], None)
        for path, field_value in (falsy_entry, (self.pick(*paths), value)):
            field, _, subfield = path.partition(".")
            if field_value is value or self.sometimes(0.2):
                record[field] = (
                    {subfield: field_value}
                    if subfield and field_value is not ABSENT
                    else field_value
                )

    def deal(self, deal_id, invalid_rate):
        stage_id = self.pick(*_FUNNEL_BY_STAGE, "st1", "st1", "ghost")
        record = {
            "id": deal_id,
            "name": self.pick("Spot load", 'The "big" one', "", None, 12),
            "status": self.pick(*_STATUSES),
            "created_at": self.time_text(invalid_rate),
            "updated_at": self.time_text(invalid_rate),
            "closed_at": self.pick(None, self.time_text(invalid_rate)),
            "win_time": self.pick(ABSENT, self.time_text(invalid_rate)),
            "total_price": self.amount(invalid_rate),
            "amount": self.amount(invalid_rate),
            "source_id": self.key("sources"),
            "campaign_id": self.key("campaigns"),
            "organization_id": self.key("organizations"),
            "contact_ids": self.id_list("contacts"),
            "product_ids": self.id_list("products"),
            "rating": self.pick(1, 3, "5", "high", ABSENT),
            "user": self.pick(ABSENT, ABSENT, "u1", [], None),
            self.pick("notes", "Status", "a.b", ""): self.pick(
                {"status": "lost"}, [1, "x"], 1.5
            ),
        }
        pipeline_id = (
            self.key("pipelines")
            if self.sometimes(0.1)
            else _FUNNEL_BY_STAGE.get(stage_id)
        )
        self.spell(
            record, pipeline_id, *["pipeline_id", "deal_pipeline.id"] * 5, "pipeline.id"
        )
        self.spell(
            record, stage_id, *["stage_id", "deal_stage.id"] * 5, "deal_stage_id"
        )
        self.spell(
            record, self.key("users"), "owner_id", "user_id", "user.id", "owner.id"
        )
        return {name: value for name, value in record.items() if value is not ABSENT}

    def member(self, resource, record_id, invalid_rate=0.0):
        record = {
            "id": record_id,
            "name": self.pick(*["Ana"] * 3, " Zoë ", "", None, ABSENT),
        }
        is_invalid = self.sometimes(invalid_rate)
        if resource == "users":
            flag = (
                self.pick("", "o", 2)
                if is_invalid
                else self.pick(True, 0, " f ", "Yes", "of", None)
            )
            record |= {
                self.pick("active", "is_active"): flag,
                "updated_at": self.time_text(0.2),
            }
        if resource == "contacts":
            record["job_title"] = self.pick("Buyer", "Buyer", "buyer", "", " ", ABSENT)
        if resource.startswith("pipeline"):
            position = (
                self.pick("", 1.5, 2**31) if is_invalid else self.pick(0, "3", -1, None)
            )
            record[self.pick("order", "order", "step_id", "index")] = position
        return {name: value for name, value in record.items() if value is not ABSENT}

    def text(self, value) -> str:
        return json.dumps(
            value,
            ensure_ascii=self.sometimes(0.5),
            sort_keys=self.sometimes(0.5),
            indent=self.pick(None, None, 1),
        )

    def payload(self, record) -> str:
        return (
            self.pick(*_INVALID_PAYLOADS) if self.sometimes(0.06) else self.text(record)
        )

    def raw_row(self, record, **columns) -> dict:
        defaults = {"payload": self.payload(record), "synced_at": STORED_AT}
        defaults["updated_at"] = self.pick(None, STORED_AT)
        return {"id": str(record["id"])} | defaults | columns

    def raw_rows(self, resource, **columns) -> list[dict]:
        ids = [_IDS[resource][0], *self.some(_IDS[resource][1:])]
        return [
            self.raw_row(self.member(resource, record_id), **columns)
            for record_id in ids
        ]

    def body(self, records, is_last_page) -> str:
        if not is_last_page:
            next_link = self.pick("2", "0", 1, [0], True)
            return self.text({"data": records, "links": {"next": next_link}})
        links = self.pick(
            None, "x", {}, *({"next": end} for end in (None, False, "", 0, [], {}))
        )
        return self.text(
            self.pick(records, {"data": records}, {"data": records, "links": links})
        )

    def request(self, records, fault_rate, **page_fields) -> list[dict]:
        page_count = self.pick(1, 2, 3)
        pages = [
            page(
                body=self.body(records[n::page_count], n == page_count - 1),
                page_no=n + 1,
                **page_fields,
            )
            for n in range(page_count)
        ]
        if self.sometimes(fault_rate):
            self.pick(*pages).update(
                self.pick(
                    {"error": self.pick("", "status 502")},
                    {
                        "body": self.pick(
                            None, "", "7", "<html>", '{"data": [{"id"', "[] []"
                        )
                    },
                    {
                        "body": self.text(
                            [{"id": "x"}, self.pick({}, {"id": None}, 7, None)]
                        )
                    },
                    {"body": self.pick("{}", '{"data": {"id": 1}}', '{"data": null}')},
                    {"page_no": 9},
                )
            )
        out_of_range_page_numbers = self.some([-1, 0, page_count + 1, 2**63 - 1], 0.1)
        for page_no in out_of_range_page_numbers:
            pages.append(
                page(
                    body=self.pick([{"id": "stray"}], "?"),
                    page_no=page_no,
                    **page_fields,
                )
            )
        return pages

    def listing(self, records, fault_rate, **page_fields) -> list[dict]:
        shards = self.pick(*[[0]] * 6, *[[3, 10]] * 3, [])
        return [
            page_row
            for n, shard in enumerate(shards)
            for page_row in self.request(
                records[n :: len(shards)], fault_rate, shard=shard, **page_fields
            )
        ]

    def run_pages(self, run_at) -> list[dict]:
        fault_rate = self.fault_rate
        listings = {("tasks", "all"): [{"id": 1}], ("users", "x"): [{"id": 2}]}
        for resource, ids in _IDS.items():
            scopes = (
                [*_IDS["pipelines"], "ghost"]
                if resource == "pipeline_stages"
                else ["all"]
            )
            for scope in scopes:
                scope_ids = [
                    i
                    for i in ids
                    if scope in ("all", _FUNNEL_BY_STAGE.get(i)) or self.sometimes(0.1)
                ]
                sampled_ids = self.with_copies(self.some(scope_ids))
                listings[resource, scope] = [
                    self.member(resource, i, fault_rate / 3) for i in sampled_ids
                ]
        for scope in ("won", "ongoing", "all"):
            ids = self.with_copies(self.some(_DEAL_IDS, 0.5))
            listings["deals", scope] = [
                self.deal(deal_id, fault_rate / 80) for deal_id in ids
            ]
        for product in [*_IDS["products"], "ghost"]:
            ids = self.with_copies(self.some([*_DEAL_IDS, None], 0.1))
            listings["deal_products", str(product)] = [
                {"id": deal_id} for deal_id in ids
            ]
        pages = []
        for (resource, scope), records in listings.items():
            is_required = scope in ("all", "won", "ongoing") and resource != "tasks"
            page_fields = {"resource": resource, "scope": scope, "run_at": run_at}
            pages += self.listing(
                records, fault_rate if is_required else 0.25, **page_fields
            )
        return pages

    def export(self) -> list[dict]:
        deal_ids = [
            self.pick("d0", *[self.pick(*_DEAL_IDS[:40])] * 2) for _ in range(300)
        ]
        return [
            {
                "seq": n * n - 50,
                "deal_id": deal_id,
                "received_at": self.instant(),
                "payload": self.payload(self.deal(self.pick(deal_id, "other"), 0.04)),
            }
            for n, deal_id in enumerate(deal_ids)
        ]

    def stored_deal(self, deal_id) -> dict:
        def pick_foreign_key(resource):
            return self.pick(None, "ghost", *map(str, _IDS[resource][-5:]))

        amount = self.pick(
            None, "0", "10", "10", "-10", "0.000001", "98765432109.876543"
        )
        return {
            "id": deal_id,
            "status": self.pick(*_STATUSES),
            "pipeline_id": self.pick("pl1", "pl1", "pl2", "ghost"),
            "stage_id": self.pick("st1", "st3", "st4", "ghost"),
            "owner_id": pick_foreign_key("users"),
            "won_at": self.pick(None, self.instant(), self.instant()),
            "created_at": self.instant(),
            "updated_at": self.instant(),
            "amount": amount and Decimal(amount),
            "source_id": pick_foreign_key("sources"),
            "campaign_id": pick_foreign_key("campaigns"),
            "organization_id": pick_foreign_key("organizations"),
        }

    def log(self) -> list[dict]:
        statuses = {
            "worker": ("ok", "error"),
            "Worker": ("ok", "error", "OK"),
            "": ("error",),
        }
        rows = [
            log_row(
                self.instant() - timedelta(days=self.pick(0, 1)),
                self.pick(*choices),
                source,
            )
            for source, choices in statuses.items()
            for _ in range(30)
        ]
        historical_rows = [row for row in rows if row["last_synced_at"] < RUNS[0]]
        return [*historical_rows, log_row(RUNS[1], "error")]


def generate_messy_tables(
    seed: int, run_count: int = 4, fault_rate: float = 0.04
) -> dict[str, list[dict]]:
    """Generate rows for all input tables. `fault_rate` is the failure rate of required requests."""
    generator = _TableGenerator(seed, fault_rate)
    stages = generator.raw_rows("pipeline_stages")
    for row in stages:
        pipeline_id = _FUNNEL_BY_STAGE.get(row["id"], "pl2")
        row["pipeline_id"] = (
            pipeline_id
            if row["id"] == "st1"
            else generator.pick(pipeline_id, pipeline_id, None, "ghost")
        )
    pairs = [
        (deal, str(product))
        for deal in _DEAL_IDS
        for product in [*_IDS["products"], "ghost"]
    ]
    return {
        "landed_pages": generator.with_copies(
            [
                page_row
                for run_at in RUNS[:run_count]
                for page_row in generator.run_pages(run_at)
            ]
        ),
        "deal_export": generator.with_copies(generator.export()),
        "raw_deals": [
            generator.raw_row(
                generator.deal(deal, 0),
                stage_id=generator.pick("st1", None),
                owner_id="0",
            )
            for deal in generator.some(_DEAL_IDS)
        ],
        **{
            f"raw_{resource}": generator.raw_rows(resource)
            for resource in ("users", "products", "organizations", "contacts")
        },
        "raw_lookups": [
            row | {"resource": resource}
            for resource in ("pipelines", "sources", "campaigns")
            for row in generator.raw_rows(resource)
        ],
        "raw_stages": stages,
        "stored_deals": [
            generator.stored_deal(deal) for deal in generator.some(_DEAL_IDS)
        ],
        "stored_deal_products": generator.with_copies(
            [
                {"deal_id": deal, "product_id": product}
                for deal, product in generator.some(pairs, 0.25)
            ]
        ),
        "sync_log": generator.with_copies(generator.log()),
    }
