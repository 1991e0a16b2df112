"""Compare monthly deal cohorts at the same age."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import deal_fields
from funnelhouse.crm.selection import DEFAULT_RUN_AT
from funnelhouse.functions.measures import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    count_with_status,
    micros_between,
    month_of,
)
from funnelhouse.sources import tables
from funnelhouse.sources.export import current_versions
from funnelhouse.sources.inputs import InputFolder

_MICROS_PER_DAY = MICROS_PER_SECOND * SECONDS_PER_DAY


def deal_cohort_outcomes(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = DEFAULT_RUN_AT,
    horizons: Sequence[int] = (30, 90, 180, 366),
) -> DataFrame:
    """Compute wins, losses and mean time to win by funnel, monthly cohort and horizon in days.

    A deal counts toward a horizon only if it is at least that old at `run_at`, which avoids bias
    against recent cohorts. A closing time earlier than the creation time is treated as missing.
    """
    deals = current_versions(
        InputFolder(spark, data_dir).read(tables.DEAL_EXPORT),
        pipeline_id=deal_fields.FUNNEL,
        status=deal_fields.STATUS,
        created_at=deal_fields.CREATED_AT,
        closed_at=deal_fields.CLOSED_AT,
    ).withColumn("horizon_days", F.explode(F.lit(sorted(set(horizons)))))
    horizon_micros = F.col("horizon_days") * _MICROS_PER_DAY
    micros_to_close = micros_between("created_at", "closed_at")
    days_to_win = F.when(F.col("status") == "won", micros_to_close / _MICROS_PER_DAY)
    return (
        deals.where(
            F.unix_micros("created_at") + horizon_micros <= F.unix_micros(F.lit(run_at))
        )
        .withColumn(
            "status",
            F.when(micros_to_close.between(0, horizon_micros), F.col("status")),
        )
        .groupBy("pipeline_id", month_of("created_at").alias("cohort"), "horizon_days")
        .agg(
            F.count("*").alias("deal_count"),
            count_with_status("won"),
            count_with_status("lost"),
            F.expr("count_if(status = 'won') / count(*) AS win_rate"),
            F.avg(days_to_win).alias("mean_days_to_win"),
        )
    )
