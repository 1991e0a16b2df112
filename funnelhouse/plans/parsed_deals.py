"""Cache the parsed raw deals across the runs of a backlog.

Every run revalidates all deals, since a late-arriving stage can make a deal valid even if it was
not resent. Parse results only change when a payload is replaced, so only upserted deals need to be
parsed again.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from funnelhouse.crm.deals import parse_deals, with_admitted_flag
from funnelhouse.operators import merge
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.warehouse import Warehouse


class ParsedDeals:
    """Context manager that caches the `parse_deals` output for the raw deals in scratch storage."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._rows: DataFrame | None = None
        self._folders = ExitStack()

    def __enter__(self) -> "ParsedDeals":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folders.close()

    def take_in(self, written_batch: DataFrame) -> None:
        """Apply a raw deals upsert batch to the cache, invalidating earlier `vetted` results."""
        if self._rows is not None and not written_batch.isEmpty():
            parsed_batch = parse_deals(written_batch)
            self._keep(
                merge.upsert(self._rows, parsed_batch, ["id"], keys=written_batch)
            )

    def vetted(self) -> DataFrame:
        """Return all parsed deals with `is_admitted` evaluated against the current stages."""
        if self._rows is None:
            self._keep(parse_deals(self._warehouse.read(tables.RAW_DEALS)))
        return with_admitted_flag(self._rows, self._warehouse)

    def _keep(self, df: DataFrame) -> None:
        # The new copy is derived from the previous one, so delete that only after the write.
        with self._folders.pop_all():
            self._rows = self._folders.enter_context(
                Scratch(self._warehouse.spark)
            ).store(df)
