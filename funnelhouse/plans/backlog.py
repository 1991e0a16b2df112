"""Read several landed runs in one batch, doing only work that is independent of warehouse tables.

Runs must be merged sequentially, but their contents can be scanned up front. Scanning a whole batch
of the backlog takes the same few Spark jobs as scanning a single run.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from funnelhouse.crm import arrivals, dimensions
from funnelhouse.crm.dimensions import Dimension
from funnelhouse.crm.run_log import from_micros
from funnelhouse.errors import IncompleteListingError
from funnelhouse.plans import steps
from funnelhouse.plans.concurrency import run_concurrently
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.pages import CHILD_RESOURCES, PageScan, is_listing
from funnelhouse.sources.warehouse import Warehouse

# The (resource, scope) of each listing whose failure aborts a run, in read order.
_REQUIRED_LISTINGS = (
    ("users", "all"),
    ("products", "all"),
    ("sources", "all"),
    ("campaigns", "all"),
    ("organizations", "all"),
    ("contacts", "all"),
    ("deals", "won"),
    ("deals", "ongoing"),
    ("pipelines", "all"),
)


def _is_required_listing() -> Column:
    return reduce(or_, (is_listing(*listing) for listing in _REQUIRED_LISTINGS))


@dataclass(frozen=True)
class LandedRun:
    """One run's pages, required listing reports, and raw deals and stages.

    Deals are evaluated lazily, so a run that ends or is stopped before loading them skips the cost.
    """

    run_at: datetime
    scan: PageScan
    reports: Mapping[tuple[str, str], Row]
    deals: DataFrame
    stages: DataFrame

    def reached(self) -> tuple[set[str], IncompleteListingError | None]:
        """Return the resources that precede the first failed listing, and its error, if any.

        Knowing this up front lets loads run concurrently with the same result as a sequential run.
        """
        completed = set()
        for resource, scope in _REQUIRED_LISTINGS:
            report = self.reports.get((resource, scope))
            if report and report.failure:
                message = f"listing {resource} ({scope}) failed: {report.failure}"
                return completed, IncompleteListingError(message)
            completed.add(resource)
        return completed, None

    def arrivals_of(self, dimension: Dimension) -> DataFrame | None:
        """Return the run's records for a dimension's raw table, or None if there are none."""
        if dimension is dimensions.STAGES:
            return steps.none_if_empty(self.stages)
        report = self.reports.get((dimension.resource, "all"))
        return dimension.arrivals(self.scan) if report and report.record_count else None


def read_runs(
    warehouse: Warehouse, pages: DataFrame, runs: Sequence[datetime], scratch: Scratch
) -> list[LandedRun]:
    """Scan the runs' pages and build listing reports. The result is valid while `scratch` is open.

    Only the required listings' reports are collected to the driver, at most nine per run.
    """
    should_scan = _is_required_listing() | F.col("resource").isin(*CHILD_RESOURCES)
    scan = PageScan.of(
        pages.where(F.col("run_at").isin(*runs) & should_scan),
        "payload",
        scratch=scratch,
        partition_by=("run_at", "resource"),
        ids_only=("deal_products",),
    )

    def collect_reports() -> dict[datetime, dict[tuple[str, str], Row]]:
        required_reports = steps.report_listings(warehouse, scan).where(
            _is_required_listing()
        )
        by_run = {run_at: {} for run_at in runs}
        for row in required_reports.withColumn(
            "run_at", F.unix_micros("run_at")
        ).collect():
            by_run[from_micros(row.run_at)][row.resource, row.scope] = row
        return by_run

    def get_deals() -> DataFrame:
        return arrivals.get_latest_raw_deals(scan, "synced_at")

    def store_stages() -> DataFrame:
        raw_stages = dimensions.STAGES.arrivals(scan)
        return scratch.store(raw_stages.select(*tables.RAW_STAGES.columns, "arrival"))

    reports, deals, stages = run_concurrently(
        warehouse.spark, collect_reports, get_deals, store_stages
    )
    return [
        LandedRun(
            run_at,
            scan.where(F.col("run_at") == run_at),
            reports[run_at],
            deals.where(F.col("synced_at") == run_at),
            stages.where(F.col("synced_at") == run_at),
        )
        for run_at in runs
    ]
