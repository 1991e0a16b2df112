"""Build small input folders for tests. All names, ids and records are synthetic."""

import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelhouse.sources import tables
from funnelhouse.sources.inputs import RAW_LOOKUPS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(38,6)": pa.decimal128(38, 6),
}
INPUT_TABLES = {
    "landed_pages": tables.LANDED_PAGES,
    "deal_export": tables.DEAL_EXPORT,
    "raw_deals": tables.RAW_DEALS,
    "raw_users": tables.RAW_USERS,
    "raw_products": tables.RAW_PRODUCTS,
    "raw_organizations": tables.RAW_ORGANIZATIONS,
    "raw_contacts": tables.RAW_CONTACTS,
    "raw_lookups": RAW_LOOKUPS,
    "raw_stages": tables.RAW_STAGES,
    "stored_deals": tables.DEALS,
    "stored_deal_products": tables.DEAL_PRODUCTS,
    "sync_log": tables.SYNC_LOG,
}

ABSENT = object()


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


STORED_AT = parse_utc("2025-01-01")
RUNS = [parse_utc(f"2025-06-0{day} 12:00:00.900001") for day in range(1, 9)]


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        (c, _ARROW_TYPES[dtype]) for c, dtype in INPUT_TABLES[table_name].types.items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_inputs(folder: Path, **rows_by_table: list[dict]) -> Path:
    """Write all input tables, leaving unspecified ones empty."""
    for table_name in INPUT_TABLES:
        write_file(
            folder / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return folder


def land_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Add a file to a table's subfolder, with a later modification time than the existing files."""
    file_index = len(list(folder.glob(f"{table_name}.parquet/*")))
    path = folder / f"{table_name}.parquet" / f"{file_index:03d}.parquet"
    write_file(path, table_name, rows)
    os.utime(path, (STORED_AT.timestamp() + file_index,) * 2)


def deal(deal_id: str, **overrides) -> dict:
    """Build an ongoing deal in stage st1 of funnel pl1. An `ABSENT` override omits the field."""
    record = {
        "id": deal_id,
        "status": "ongoing",
        "pipeline_id": "pl1",
        "stage_id": "st1",
        "created_at": "2024-01-01T00:00:00Z",
        "updated_at": "2024-01-02T00:00:00Z",
    }
    return {
        name: value
        for name, value in (record | overrides).items()
        if value is not ABSENT
    }


def raw(record: dict, **columns) -> dict:
    return dict(
        id=str(record["id"]), payload=json.dumps(record), synced_at=STORED_AT, **columns
    )


def make_version(seq: int, record: dict, received_at: datetime = STORED_AT) -> dict:
    payload = json.dumps(record)
    return {
        "seq": seq,
        "deal_id": record["id"],
        "received_at": received_at,
        "payload": payload,
    }


def page(
    resource: str, body, scope="all", run_at=RUNS[0], page_no=1, shard=0, error=None
) -> dict:
    """Build a landed page row. The body is serialized as JSON unless it is a string or None."""
    return {
        "run_at": run_at,
        "resource": resource,
        "scope": scope,
        "shard": shard,
        "page_no": page_no,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        "error": error,
    }


def log_row(run_at: datetime, status: str = "ok", source: str = "worker") -> dict:
    return {"source": source, "last_synced_at": run_at, "status": status}


KNOWN_DIMENSIONS = {
    "raw_users": [raw({"id": "u1"})],
    "raw_products": [raw({"id": "p1"}), raw({"id": "p2"})],
    "raw_contacts": [raw({"id": "c1"}), raw({"id": 7})],
    "raw_lookups": [
        raw({"id": funnel_id}, resource="pipelines") for funnel_id in ("pl1", "pl2")
    ],
    "raw_stages": [
        raw({"id": "st1"}, pipeline_id="pl1"),
        raw({"id": "st2"}, pipeline_id="pl2"),
    ],
}


def create_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)
