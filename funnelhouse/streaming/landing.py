"""Buffer landed pages until the stream has delivered every page of their run.

Only page headers are buffered in a table. The bodies are read from the landing folder once their
run is complete, as determined by `funnelhouse.sources.seals`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.crm import run_log
from funnelhouse.sources import tables
from funnelhouse.sources.seals import (
    first_incomplete_run,
    infer_completion_markers,
    is_before,
    page_headers,
)
from funnelhouse.sources.tables import Table
from funnelhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LandingZone:
    """Track the pending pages of one stream, whose runs are logged under `source`.

    `read_pages` reads the current contents of the landing folder. If `is_final` is set, no more
    pages are expected and runs do not need a completion marker.
    """

    warehouse: Warehouse
    read_pages: Callable[[], DataFrame]
    is_final: bool = False
    source: str = run_log.WORKER_SOURCE

    @property
    def waiting_pages(self) -> Table:
        return Table(
            f"{self.source}_waiting_pages",
            "run_at timestamp, resource string, scope string, shard bigint, page_no bigint, "
            "page_count bigint",
            tables.LANDED_PAGES.key,
        )

    def take_in(self, pages: DataFrame) -> None:
        self.warehouse.append(self.waiting_pages, page_headers(pages))

    def load_complete_runs(
        self, load_pages: Callable[[DataFrame], object]
    ) -> datetime | None:
        """Pass the pages of complete runs to `load_pages` and return the first incomplete run."""
        log_df = self.warehouse.read(tables.SYNC_LOG)
        pending_df = run_log.filter_unlogged_rows(
            self.warehouse.read(self.waiting_pages), log_df, self.source
        )
        inferred_markers_df = None
        if self.is_final:
            inferred_markers_df = run_log.filter_unlogged_rows(
                infer_completion_markers(self.read_pages()), log_df, self.source
            )
        first_incomplete_at = first_incomplete_run(pending_df, inferred_markers_df)

        is_complete = is_before("run_at", first_incomplete_at)
        for runs in run_log.iter_unlogged_run_batches(
            pending_df.where(is_complete), log_df, self.source
        ):
            load_pages(self.read_pages().where(F.col("run_at").isin(runs)))
            self.warehouse.replace(
                self.waiting_pages, pending_df.where(F.col("run_at") > runs[-1])
            )
        return first_incomplete_at
