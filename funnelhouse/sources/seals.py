"""Determine which runs have landed completely.

A fetcher ends a run by writing a *completion marker*: an extra page with resource `seal` and body
`{"page_count": n}`. The run is complete once that many distinct pages have landed, before or after
the marker. Runs load in order, so an incomplete run blocks all later runs.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.crm.run_log import from_micros
from funnelhouse.sources.pages import PAGE_KEY, is_listing

logger = logging.getLogger(__name__)

COMPLETION_MARKER = "seal"


def page_headers(pages: DataFrame) -> DataFrame:
    """Return each page's key columns, plus `page_count` for completion markers."""
    expected_count = F.expr("from_json(body, 'page_count bigint').page_count")
    return pages.select(
        *PAGE_KEY,
        F.when(is_listing(COMPLETION_MARKER), expected_count).alias("page_count")
    )


def nullify_bodies(pages: DataFrame) -> DataFrame:
    """Set `body` to null except on completion markers, so the Parquet reader can prune it."""
    data_pages = pages.where(~F.col("resource").eqNullSafe(COMPLETION_MARKER)).drop(
        "body"
    )
    return pages.where(is_listing(COMPLETION_MARKER)).unionByName(
        data_pages, allowMissingColumns=True
    )


def _count_pages_per_run(headers: DataFrame, count_col: str) -> DataFrame:
    distinct_pages = headers.select(PAGE_KEY).distinct()
    return distinct_pages.groupBy("run_at").agg(
        F.count_if(~is_listing(COMPLETION_MARKER)).alias(count_col)
    )


def infer_completion_markers(headers: DataFrame) -> DataFrame:
    """Return `run_at` and `page_count` for runs the caller knows will receive no more pages."""
    return _count_pages_per_run(headers, "page_count")


def first_incomplete_run(
    headers: DataFrame, extra_markers: DataFrame | None = None
) -> datetime | None:
    """Return the earliest run with no completion marker or fewer pages than expected, if any."""
    markers = headers.select("run_at", "page_count")
    runs = (
        (markers if extra_markers is None else markers.unionByName(extra_markers))
        .unionByName(_count_pages_per_run(headers, "arrived"), allowMissingColumns=True)
        .groupBy("run_at")
        .agg(F.expr("coalesce(max(arrived), 0) >= max(page_count) AS is_complete"))
    )
    incomplete_runs = runs.where("is_complete IS NOT TRUE")
    micros, count = incomplete_runs.agg(
        F.unix_micros(F.min("run_at")), F.count("*")
    ).first()
    if not count:
        return None
    first_run_at = from_micros(micros)
    logger.warning(
        "%d run(s) lack pages or a seal; all from %s on wait",
        count,
        first_run_at.isoformat(),
    )
    return first_run_at


def is_before(column: str, run_at: datetime | None) -> Column:
    """Return a predicate for timestamps before a `first_incomplete_run` result (true if None)."""
    return F.lit(True) if run_at is None else F.col(column) < run_at
