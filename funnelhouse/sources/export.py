"""Read the change export, which has one row per saved version of a deal.

`seq` is the arrival order, and rows with the same `seq` are duplicates. Fields are extracted before
any shuffle, so payloads are only shuffled when the caller asks to keep them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.fields import Field, read_fields
from funnelhouse.operators.merge import latest_per_key


def export_rows(export: DataFrame, **fields: Field) -> DataFrame:
    """Return all rows, including duplicates, with the given fields in place of the payload."""
    return read_fields(export, **fields).drop("payload")


def distinct_versions(export: DataFrame, **fields: Field) -> DataFrame:
    """Deduplicate to one row per version, with the given fields in place of the payload."""
    return export_rows(export, **fields).distinct()


def current_seqs(export: DataFrame) -> DataFrame:
    """Return each deal's highest `seq`, which marks its current version. No payload is read."""
    return export.groupBy("deal_id").agg(F.max("seq").alias("seq")).select("seq")


def current_versions(export: DataFrame, **fields: Field) -> DataFrame:
    """Return each deal's current version, with the given fields in place of the payload."""
    return latest_per_key(
        export_rows(export, **fields).drop("received_at"), ["deal_id"], "seq"
    )


def current_payloads_where(
    export: DataFrame, condition: Column, **fields: Field
) -> DataFrame:
    """Return `id`, `seq`, `payload` and the given fields for current versions matching `condition`.

    The condition is evaluated on the extracted fields. Non-matching versions are shuffled without
    their payload.
    """
    df = read_fields(export, **fields).withColumn(
        "payload", F.when(condition, F.col("payload"))
    )
    df = df.select(F.col("deal_id").alias("id"), "seq", "payload", *fields)
    return latest_per_key(df, ["id"], "seq").where("payload IS NOT NULL")
