"""Schema and key definitions for the input tables and core warehouse tables.

A *funnel* is what the CRM calls a pipeline. Table and column names use the CRM's term.
"""

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.casts import MONEY_TYPE


def month_partition(time_col: str) -> str:
    """Build a monthly partition expression, so updates to recent rows don't rewrite older data."""
    return f"coalesce(date_format({time_col}, 'yyyy-MM'), 'undated')"


def quarter_partition(time_col: str) -> str:
    """Like `month_partition`, but quarterly, to avoid small files in narrow tables."""
    return f"coalesce(date_format({time_col}, 'yyyy-QQQ'), 'undated')"


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema (`name type, ...`) and primary key columns.

    Input files may use Hive-style `column=value` directories for the `partition_by` columns. In the
    warehouse, the SQL expression `part` gives each row's partition and should have low cardinality.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ("id",)
    partition_by: tuple[str, ...] = ()
    part: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ", 1) for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def with_columns(self, schema: str) -> "Table":
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, schema=f"{self.schema}, {schema}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(f"cast(`{c}` AS {t}) AS `{c}`" for c, t in self.types.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        nulls = ", ".join(f"cast(NULL AS {t}) AS `{c}`" for c, t in self.types.items())
        return spark.sql(f"SELECT {nulls} WHERE false")


class Store(Protocol):
    """A readable source of tables, such as an input directory or a warehouse."""

    def read(self, table: Table) -> DataFrame: ...


LANDED_PAGES = Table(
    "landed_pages",
    "run_at timestamp, resource string, scope string, shard bigint, page_no bigint, "
    "body string, error string",
    key=("run_at", "resource", "scope", "shard", "page_no"),
    partition_by=("run_at", "resource"),
)
DEAL_EXPORT = Table(
    "deal_export",
    "seq bigint, deal_id string, received_at timestamp, payload string",
    ("seq",),
)

_RAW_SCHEMA = "id string, payload string, synced_at timestamp"
_RAW_DATED_SCHEMA = f"{_RAW_SCHEMA}, updated_at timestamp"

RAW_USERS = Table("raw_users", _RAW_DATED_SCHEMA)
RAW_PRODUCTS = Table("raw_products", _RAW_DATED_SCHEMA)
RAW_SOURCES = Table("raw_sources", _RAW_SCHEMA)
RAW_CAMPAIGNS = Table("raw_campaigns", _RAW_SCHEMA)
RAW_ORGANIZATIONS = Table("raw_organizations", _RAW_SCHEMA)
RAW_CONTACTS = Table("raw_contacts", _RAW_SCHEMA)
RAW_FUNNELS = Table("raw_pipelines", _RAW_DATED_SCHEMA)
RAW_STAGES = Table("raw_pipeline_stages", f"{_RAW_DATED_SCHEMA}, pipeline_id string")
RAW_DEALS = Table(
    "raw_deals",
    f"{_RAW_DATED_SCHEMA}, status string, pipeline_id string, stage_id string, owner_id string",
    # Every run reloads all ongoing deals. Other deals rarely change after they are loaded.
    part=f"if(status = 'ongoing', 'ongoing', {month_partition('synced_at')})",
)
RAW_DEAL_PRODUCTS = Table(
    "raw_deal_products",
    "deal_id string, product_id string, synced_at timestamp",
    key=("deal_id", "product_id"),
)

_ID_NAME_SCHEMA = "id string, name string"

USERS = Table("users", f"{_ID_NAME_SCHEMA}, is_active boolean")
PRODUCTS = Table("products", _ID_NAME_SCHEMA)
SOURCES = Table("sources", _ID_NAME_SCHEMA)
CAMPAIGNS = Table("campaigns", _ID_NAME_SCHEMA)
ORGANIZATIONS = Table("organizations", _ID_NAME_SCHEMA)
CONTACTS = Table("contacts", f"{_ID_NAME_SCHEMA}, job_title string")
FUNNELS = Table("pipelines", f"{_ID_NAME_SCHEMA}, position int")
STAGES = Table(
    "pipeline_stages", "id string, pipeline_id string, name string, position int"
)

DEALS = Table(
    "deals",
    f"{_ID_NAME_SCHEMA}, status string, pipeline_id string, stage_id string, owner_id string, "
    f"won_at timestamp, created_at timestamp, updated_at timestamp, amount {MONEY_TYPE}, "
    "source_id string, campaign_id string, organization_id string",
    part=quarter_partition("created_at"),
)
DEAL_PRODUCTS = Table(
    "deal_products", "deal_id string, product_id string", key=("deal_id", "product_id")
)
DEAL_CONTACTS = Table(
    "deal_contacts", "deal_id string, contact_id string", key=("deal_id", "contact_id")
)
DEAL_METRICS = Table(
    "deal_metrics",
    "pipeline_id string, stage_id string, status string, month string, pipeline_name string, "
    f"stage_name string, deal_count bigint, total_amount {MONEY_TYPE}",
    key=("pipeline_id", "stage_id", "status", "month"),
)

SYNC_LOG = Table(
    "sync_log",
    "source string, last_synced_at timestamp, status string, error_message string",
    key=("source", "last_synced_at", "status"),
    part=month_partition("last_synced_at"),
)
LISTING_REPORTS = Table(
    "listing_reports",
    "run_at timestamp, resource string, scope string, page_count bigint, record_count bigint, "
    "failure string",
    key=("run_at", "resource", "scope"),
    part="date_format(run_at, 'yyyy-MM-dd')",
)
QUARANTINED_DEALS = Table(
    "quarantined_deals",
    "id string, reason string, pipeline_id string, stage_id string, payload string",
)

RAW_TABLES = (
    RAW_USERS,
    RAW_PRODUCTS,
    RAW_SOURCES,
    RAW_CAMPAIGNS,
    RAW_ORGANIZATIONS,
    RAW_CONTACTS,
    RAW_FUNNELS,
    RAW_STAGES,
    RAW_DEALS,
    RAW_DEAL_PRODUCTS,
)
DIMENSION_TABLES = (
    USERS,
    PRODUCTS,
    SOURCES,
    CAMPAIGNS,
    ORGANIZATIONS,
    CONTACTS,
    FUNNELS,
    STAGES,
)
TYPED_TABLES = (*DIMENSION_TABLES, DEALS, DEAL_PRODUCTS, DEAL_CONTACTS)
CORE_TABLES = (*RAW_TABLES, *TYPED_TABLES, DEAL_METRICS, SYNC_LOG)
