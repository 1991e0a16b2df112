"""Detect likely duplicate records with fuzzy matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import dimensions
from funnelhouse.operators.edit_distance import find_similar_pairs
from funnelhouse.operators.lookups import add_lookup_columns
from funnelhouse.scratch import Scratch
from funnelhouse.sources.inputs import InputFolder

_NORMALIZED_NAME = r"nullif(trim(regexp_replace(lower(name), r'[ \t\n\r]+', ' ')), '')"


def duplicate_organizations(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Return each organization with its number of fuzzy name matches and its closest match.

    Names are normalized for case and whitespace, and match within `max_distance` edits. An empty
    name matches nothing, and ties go to the smallest id. Organizations with the same normalized
    name are grouped first, so even a very common name causes no pair explosion.
    """
    scratch = Scratch(spark)
    organizations = dimensions.ORGANIZATIONS.names(InputFolder(spark, data_dir))
    organizations = scratch.store(
        organizations.withColumn("text", F.expr(_NORMALIZED_NAME))
    )
    by_name = organizations.where("text IS NOT NULL").groupBy("text")
    groups = scratch.store(
        by_name.agg(F.min("id").alias("id"), F.count("*").alias("members"))
    )
    members = organizations.join(
        groups.withColumnRenamed("id", "first_id"), "text", "left"
    )
    members = scratch.store(members.drop("text"))

    similar_pairs = find_similar_pairs(groups, max_distance)
    similar_pairs = similar_pairs.selectExpr(
        "stack(2, a, b, b, a) AS (id, other)", "distance"
    )
    matches = add_lookup_columns(
        similar_pairs, "other", groups, members="members"
    ).groupBy("id")
    matches = matches.agg(
        F.expr("sum(members) AS near"), F.expr("min((distance, other)) AS best")
    )
    second_ids = members.where("id != first_id").groupBy("first_id").agg(F.min("id"))

    enriched = add_lookup_columns(
        members, "first_id", scratch.store(matches), near="near", best="best"
    )
    enriched = add_lookup_columns(
        enriched,
        "first_id",
        scratch.store(second_ids.toDF("id", "second")),
        second_id="second",
    )
    return enriched.selectExpr(
        "id AS organization_id",
        "name",
        "coalesce(members - 1, 0) + coalesce(near, 0) AS match_count",
        "if(members > 1, if(id = first_id, second_id, first_id), best.other) AS best_match_id",
        "if(members > 1, 0, best.distance) AS distance",
    )
