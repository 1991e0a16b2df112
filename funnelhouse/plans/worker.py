"""End-to-end sync job: load each landed run into all warehouse tables and log its outcome.

A run processes users, products, sources, campaigns, organizations, contacts, won deals,
ongoing deals, funnels, stages, the fact table, both bridge tables and the metrics. A failed
listing or an unparseable value fails the run at that step. Data already loaded is not rolled back,
and later runs still proceed. The only failures that are skipped are listings of a single funnel's
stages or a single product's deals.

The log row is written last and every step is idempotent, so a run that is interrupted in any
other way is retried on the next start.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.crm import dimensions, run_log
from funnelhouse.crm.arrivals import extract_deal_product_pairs, scan_product_listings
from funnelhouse.crm.bridges import deals_with_pair_counts
from funnelhouse.crm.run_log import WORKER_SOURCE, RunOutcome
from funnelhouse.errors import SourceDataError
from funnelhouse.operators.lookups import filter_matched
from funnelhouse.plans import steps
from funnelhouse.plans.backlog import LandedRun, read_runs
from funnelhouse.plans.concurrency import run_concurrently
from funnelhouse.plans.parsed_deals import ParsedDeals
from funnelhouse.scratch import Scratch
from funnelhouse.session import BALANCED_SCAN_SETTINGS, with_settings
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder, open_warehouse
from funnelhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class _StopRequested(Exception):
    """The caller has asked the worker to stop."""


class Worker:
    """Loads landed runs into one warehouse.

    `should_stop` is polled between steps. If it returns True, the worker stops without logging the
    current run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: str = WORKER_SOURCE,
        should_stop: Callable[[], bool] = lambda: False,
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._source = source
        self._should_stop = should_stop

    def sync(self, pages: DataFrame) -> list[RunOutcome]:
        """Load every unlogged run in `pages`, oldest first, and return the outcomes."""
        return list(self.sync_each(pages))

    def sync_each(self, pages: DataFrame) -> Iterator[RunOutcome]:
        """Like `sync`, but yield each outcome as soon as it is logged."""
        sync_log = self._warehouse.read(tables.SYNC_LOG)
        logger.info(
            "the watermark is %s", run_log.read_watermark(sync_log, self._source)
        )
        try:
            for run_times in run_log.iter_unlogged_run_batches(
                pages, sync_log, self._source
            ):
                yield from self._sync_runs(pages, run_times)
        except _StopRequested:
            logger.warning("stopped inside a run, which the next start will do again")
        steps.create_missing_tables(self._warehouse, tables.CORE_TABLES)

    def _sync_runs(
        self, pages: DataFrame, run_times: list[datetime]
    ) -> Iterator[RunOutcome]:
        with Scratch(self._spark) as scratch, ParsedDeals(
            self._warehouse
        ) as parsed_deals:
            with with_settings(self._spark, BALANCED_SCAN_SETTINGS):
                landed_runs = read_runs(self._warehouse, pages, run_times, scratch)
            for run in landed_runs:
                yield self._sync_run(run, parsed_deals)

    def _sync_run(self, run: LandedRun, parsed_deals: ParsedDeals) -> RunOutcome:
        self._stop_if_asked()
        try:
            with Scratch(self._spark) as scratch, with_settings(
                self._spark, BALANCED_SCAN_SETTINGS
            ):
                self._write_tables(run, parsed_deals, scratch)
            outcome = RunOutcome(run.run_at)
            logger.info("run %s is ok", run.run_at.isoformat())
        except SourceDataError as error:
            outcome = RunOutcome(run.run_at, str(error))
            logger.error("run %s ended as an error: %s", run.run_at.isoformat(), error)
        steps.log_run(self._warehouse, outcome, self._source)
        return outcome

    def _write_tables(
        self, run: LandedRun, parsed_deals: ParsedDeals, scratch: Scratch
    ) -> None:
        """Load a run in four phases: users, other resources, fact table, bridges and metrics."""
        warehouse = self._warehouse
        loadable_resources, failure = run.reached()
        merge = partial(steps.merge_dimensions, warehouse, run.arrivals_of)
        loaders = {
            dim.resource: partial(merge, [dim])
            for dim in dimensions.SNAPSHOT_DIMENSIONS
        }
        loaders["pipelines"] = partial(merge, [dimensions.FUNNELS, dimensions.STAGES])
        loaders["deals"] = partial(self._merge_deals, run.deals, parsed_deals, scratch)
        # Only users and funnels can contain unparseable values, and they are first and last in order.
        for resources in (
            loadable_resources & {"users"},
            loadable_resources - {"users"},
        ):
            self._wave(*(loaders[resource] for resource in resources))
        if failure:
            raise failure

        validated_deals = parsed_deals.vetted()
        self._wave(partial(steps.update_fact, warehouse, validated_deals))

        deals_in_fact = filter_matched(
            validated_deals, "id", warehouse.read(tables.DEALS)
        )
        products = dimensions.PRODUCTS.members(warehouse)

        def load_product_bridge() -> None:
            listings = scan_product_listings(
                replace(run.scan, scratch=scratch), products
            )
            steps.load_deal_products(warehouse, extract_deal_product_pairs(listings))

        self._wave(
            partial(steps.rebuild_contact_bridge, warehouse, deals_in_fact),
            load_product_bridge,
            partial(steps.refresh_metrics, warehouse),
        )

    def _merge_deals(
        self, deals: DataFrame, parsed_deals: ParsedDeals, scratch: Scratch
    ) -> None:
        batch = scratch.store(deals)
        merge_raw = partial(steps.merge_raw_deals, self._warehouse, batch, scratch)
        run_concurrently(self._spark, merge_raw, partial(parsed_deals.take_in, batch))

    def _wave(self, *independent_steps: Callable[[], object]) -> list:
        results = run_concurrently(self._spark, *independent_steps)
        self._stop_if_asked()
        return results

    def _stop_if_asked(self) -> None:
        if self._should_stop():
            raise _StopRequested


def sync_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_error: Callable[[RunOutcome], None] | None = None,
) -> DataFrame:
    """Sync the warehouse tables with all landed runs and return the deal metrics.

    A failed run is logged as an error and its outcome is passed to `on_error`.
    """
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    pages = InputFolder(spark, data_dir).read(tables.LANDED_PAGES)
    for outcome in Worker(warehouse).sync_each(pages):
        if outcome.error is not None and on_error is not None:
            on_error(outcome)
    return warehouse.read(tables.DEAL_METRICS)


def sync_first_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the initial load from landed pages only and return the deals with bridge row counts."""
    warehouse = open_warehouse(spark, warehouse_dir)
    Worker(warehouse).sync(InputFolder(spark, data_dir).read(tables.LANDED_PAGES))
    return deals_with_pair_counts(warehouse)
