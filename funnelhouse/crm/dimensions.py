"""Sources and type conversions for the eight dimensions."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.crm.arrivals import read_snapshot_records, read_stage_records
from funnelhouse.functions.casts import (
    blank_to_null,
    parse_boolean,
    parse_integer,
    parse_timestamp,
)
from funnelhouse.functions.fields import Field, read_fields, text
from funnelhouse.operators.lookups import filter_matched
from funnelhouse.sources import tables
from funnelhouse.sources.pages import PageScan
from funnelhouse.sources.tables import Store, Table


@dataclass(frozen=True)
class StrictColumn:
    """A column that uses a default if its source is null, and must otherwise cast successfully."""

    name: str
    source: Field
    convert: Callable[[str], Column]
    default: bool | int


@dataclass(frozen=True)
class Dimension:
    """A resource stored in full in a raw table and normalized to id, name and other columns."""

    resource: str
    raw: Table
    typed: Table
    fields: dict[str, Field] = field(default_factory=dict)
    strict: StrictColumn | None = None

    def arrivals(self, scan: PageScan) -> DataFrame:
        """Return the landed records with the raw table's columns and their `arrival` order."""
        records = self._records(scan)
        if "updated_at" in self.raw.columns:
            return read_fields(
                records, updated_at=text("updated_at").typed(parse_timestamp)
            )
        return records

    def members(self, store: Store) -> DataFrame:
        """Return the raw rows that deals may reference."""
        return store.read(self.raw)

    def names(self, store: Store) -> DataFrame:
        """Return the `id` and untrimmed `name` of each dimension member."""
        return read_fields(self.members(store), name=text("name")).select("id", "name")

    def normalize(self, store: Store) -> DataFrame:
        """Return the dimension members, parsed with `type_rows`."""
        return self.type_rows(self.members(store))

    def type_rows(self, raw_df: DataFrame) -> DataFrame:
        """Replace each raw row's payload with the typed table's columns.

        If the dimension has a strict column, `unreadable` describes any value that failed to cast.
        """
        fields = {"name": text("name"), **self.fields}
        if self.strict is None:
            return read_fields(raw_df, **fields).drop("payload")
        column = self.strict
        parsed = read_fields(raw_df, given=column.source, **fields)
        value = F.when(F.isnull("given"), column.default).otherwise(
            column.convert("given")
        )
        cast_error = F.expr(
            f"""if(`{column.name}` IS NULL, '{column.name} "' || given || '"', NULL)"""
        )
        typed = parsed.withColumn(column.name, value).withColumn(
            "unreadable", cast_error
        )
        return typed.drop("payload", "given")

    def _records(self, scan: PageScan) -> DataFrame:
        return read_snapshot_records(scan, self.resource)


class _StageDimension(Dimension):
    """Stages are listed per funnel. Those with an unknown funnel are excluded from `members`."""

    def members(self, store: Store) -> DataFrame:
        return filter_matched(
            store.read(self.raw), "pipeline_id", FUNNELS.members(store)
        )

    def _records(self, scan: PageScan) -> DataFrame:
        return read_stage_records(scan)


USERS = Dimension(
    "users",
    tables.RAW_USERS,
    tables.USERS,
    strict=StrictColumn(
        "is_active", text("active", "is_active"), parse_boolean, default=True
    ),
)
PRODUCTS = Dimension("products", tables.RAW_PRODUCTS, tables.PRODUCTS)
SOURCES = Dimension("sources", tables.RAW_SOURCES, tables.SOURCES)
CAMPAIGNS = Dimension("campaigns", tables.RAW_CAMPAIGNS, tables.CAMPAIGNS)
ORGANIZATIONS = Dimension(
    "organizations", tables.RAW_ORGANIZATIONS, tables.ORGANIZATIONS
)
CONTACTS = Dimension(
    "contacts",
    tables.RAW_CONTACTS,
    tables.CONTACTS,
    fields={"job_title": text("job_title").typed(blank_to_null)},
)
FUNNELS = Dimension(
    "pipelines",
    tables.RAW_FUNNELS,
    tables.FUNNELS,
    strict=StrictColumn("position", text("order"), parse_integer, default=0),
)
STAGES = _StageDimension(
    "pipeline_stages",
    tables.RAW_STAGES,
    tables.STAGES,
    strict=StrictColumn(
        "position", text("order", "step_id", "index"), parse_integer, default=0
    ),
)

# Dimensions fetched as a full snapshot on every run, under the scope `all`.
SNAPSHOT_DIMENSIONS = (
    USERS,
    PRODUCTS,
    SOURCES,
    CAMPAIGNS,
    ORGANIZATIONS,
    CONTACTS,
    FUNNELS,
)
ALL_DIMENSIONS = (*SNAPSHOT_DIMENSIONS, STAGES)

# The dimension referenced by each optional foreign key of the fact table.
DIMENSIONS_BY_OPTIONAL_KEY = {
    "owner_id": USERS,
    "source_id": SOURCES,
    "campaign_id": CAMPAIGNS,
    "organization_id": ORGANIZATIONS,
}
