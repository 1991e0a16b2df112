"""Skew-tolerant window functions over ordered groups of any size.

A regular window sorts each group in a single task, which fails when one deal or source has a large
share of all rows. Here rows are range-partitioned by group and sort key into evenly sized *slices*,
so a large group spans many of them. The window runs within each slice, and is combined with a
carry-over computed from the partial aggregates of the group's other slices. Only groups that start
a slice can need one, so there are at most two carry-over rows per slice, regardless of row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.scratch import Scratch

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function over the SQL expression `value`, decomposed for per-slice evaluation.

    `function` is evaluated with its `frame` once over a slice's rows and once over the per-slice
    `summary` aggregates. `combine` merges the two results, either of which may be null.
    """

    value: str
    function: str
    frame: str
    summary: str
    combine: str

    def over(
        self, value: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> str:
        window = f"PARTITION BY {_listed(partition_cols)} ORDER BY {_listed(order_cols, '{} NULLS LAST')}"
        return f"{self.function}({value}) OVER ({window} {self.frame})"


def max_before(value: str) -> SlicedWindowFunction:
    """Return the maximum non-null value in preceding rows, or null if there is none."""
    return SlicedWindowFunction(
        value,
        "max",
        _PRECEDING_ROWS_FRAME,
        "max({value})",
        "greatest({own}, {carried})",
    )


def sum_before(value: str) -> SlicedWindowFunction:
    """Return the sum over preceding rows, or 0 if there are none."""
    combine_sql = "coalesce({own}, 0) + coalesce({carried}, 0)"
    return SlicedWindowFunction(
        value, "sum", _PRECEDING_ROWS_FRAME, "sum({value})", combine_sql
    )


def count_before() -> SlicedWindowFunction:
    """Return the number of preceding rows."""
    return sum_before("1L")


def group_size() -> SlicedWindowFunction:
    """Return the total number of rows in the group."""
    return SlicedWindowFunction(
        "1L", "sum", _ALL_ROWS_FRAME, "sum({value})", "coalesce({carried}, {own})"
    )


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Return the previous row's `columns` as a struct, or null for the group's first row."""
    row = f"struct({_listed(columns)})"
    return SlicedWindowFunction(
        row, "lag", "", "max_by({value}, {place})", "coalesce({own}, {carried})"
    )


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Return the next row's `columns` as a struct, or null for the group's last row."""
    row = f"struct({_listed(columns)})"
    return SlicedWindowFunction(
        row, "lead", "", "min_by({value}, {place})", "coalesce({own}, {carried})"
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned into slices, ready for window functions."""

    _sliced: DataFrame
    _group: tuple[str, ...]
    _order: tuple[str, ...]
    _slice_count: int
    _border_hashes: tuple[int, ...]
    _has_task_per_slice: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        scratch: Scratch | None = None,
    ) -> "OrderedGroups":
        """Order each group ascending, nulls last. `order_cols` must be unique within a group.

        With no group columns, all rows form one group. The slices are materialised because Spark
        samples the range boundaries and would choose different ones on each evaluation.
        """
        scratch = scratch or Scratch(df.sparkSession)
        partitioned = df.repartitionByRange(
            *group_cols, *map(F.asc_nulls_last, order_cols)
        )
        with_slice_id = partitioned.selectExpr(
            "*", "spark_partition_id() AS _slice", "0 AS _all"
        )
        sliced = scratch.store(with_slice_id)
        group_cols = tuple(group_cols) or ("_all",)
        first_group_hash = F.min_by(F.xxhash64(*group_cols), F.struct(*group_cols))
        # Collects only one hash per shuffle partition.
        slice_starts = sorted(sliced.groupBy("_slice").agg(first_group_hash).collect())
        slice_count = slice_starts[-1][0] + 1 if slice_starts else 1
        boundary_hashes = tuple({group_hash for _, group_hash in slice_starts[1:]})
        return cls(sliced, group_cols, tuple(order_cols), slice_count, boundary_hashes)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop("_slice", "_all")

    def where(self, condition: Column | str) -> "OrderedGroups":
        return replace(self, _sliced=self._sliced.where(condition))

    def with_running(self, **functions: SlicedWindowFunction) -> "OrderedGroups":
        """Add one column per window function."""
        partition_cols = ["_slice", *self._group]
        df, carry_exprs = self._sliced, dict.fromkeys(functions, "NULL")
        if not self._has_task_per_slice:
            df = df.repartitionById(self._slice_count, "_slice")
        if self._border_hashes:
            join_condition = F.expr(
                " AND ".join(f"`{name}` <=> `_of_{name}`" for name in partition_cols)
            )
            df = df.join(F.broadcast(self._carried(functions)), join_condition, "left")
            carry_exprs = {name: f"`_carried_{name}`" for name in functions}

        def build_column(name: str, function: SlicedWindowFunction) -> Column:
            local_expr = function.over(function.value, partition_cols, self._order)
            return F.expr(
                function.combine.format(own=local_expr, carried=carry_exprs[name])
            ).alias(name)

        window_cols = (
            build_column(name, function) for name, function in functions.items()
        )
        df = df.select(*self._sliced.columns, *window_cols)
        return replace(self, _sliced=df, _has_task_per_slice=True)

    def _carried(self, functions: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute each function's per-slice carry-over for the groups at slice boundaries."""
        hashes = ", ".join(f"{value}L" for value in self._border_hashes)
        sort_key = f"struct({_listed(self._order, '{0} IS NULL, {0}')})"
        partial_aggs = (
            F.expr(f.summary.format(value=f.value, place=sort_key)).alias(name)
            for name, f in functions.items()
        )
        carry_exprs = (
            f"{f.over(f'`{name}`', self._group, ['_slice'])} AS `_carried_{name}`"
            for name, f in functions.items()
        )
        return (
            self._sliced.where(f"xxhash64({_listed(self._group)}) IN ({hashes})")
            .groupBy("_slice", *self._group)
            .agg(*partial_aggs)
            .selectExpr(
                *(f"`{n}` AS `_of_{n}`" for n in ("_slice", *self._group)), *carry_exprs
            )
        )


def _listed(names: Sequence[str], template: str = "{}") -> str:
    return ", ".join(template.format(f"`{name}`") for name in names)
