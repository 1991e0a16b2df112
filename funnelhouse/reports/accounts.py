"""Reports on the organizations and contacts associated with deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import deal_fields, dimensions
from funnelhouse.crm.bridges import build_deal_contact_bridge
from funnelhouse.functions.fields import read_fields
from funnelhouse.functions.measures import amount_with_status, count_with_status
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.lookups import add_lookup_columns, filter_matched
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.export import export_rows
from funnelhouse.sources.inputs import InputFolder


def job_title_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contacts, deals and wins by job title. A deal counts once per distinct title."""
    inputs = InputFolder(spark, data_dir)
    raw_deals = read_fields(
        inputs.read(tables.RAW_DEALS), contact_ids=deal_fields.CONTACTS
    )
    deals = inputs.read(tables.DEALS).join(raw_deals.select("id", "contact_ids"), "id")
    titles = dimensions.CONTACTS.normalize(inputs).selectExpr(
        "id AS contact_id", "job_title"
    )
    pairs = deals.withColumn("contact_id", F.explode("contact_ids")).join(
        titles, "contact_id"
    )
    # Split each pair into a contact row and a deal row to deduplicate both in one shuffle.
    stacked = pairs.selectExpr(
        "job_title",
        """stack(2, contact_id, NULL, NULL, NULL, NULL, id, status, amount)
            AS (contact_id, deal_id, status, amount)""",
    )
    return (
        stacked.distinct()
        .groupBy("job_title")
        .agg(
            F.count("contact_id").alias("contact_count"),
            F.count("deal_id").alias("deal_count"),
            count_with_status("won"),
            amount_with_status("won"),
        )
    )


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group organizations that are connected by shared contacts, directly or transitively.

    The group id is the smallest organization id in the group.
    """
    inputs = InputFolder(spark, data_dir)
    scratch = Scratch(spark)
    organizations = dimensions.ORGANIZATIONS.members(inputs).select("id")
    deals = read_fields(
        inputs.read(tables.RAW_DEALS),
        organization_id=deal_fields.ORGANIZATION,
        contact_ids=deal_fields.CONTACTS,
    )
    deal_contacts = build_deal_contact_bridge(
        deals, dimensions.CONTACTS.members(inputs)
    )
    links = deal_contacts.select("organization_id", "contact_id").distinct()
    links = scratch.store(filter_matched(links, "organization_id", organizations))

    # Linking a contact's organizations to one hub gives the same components as linking all pairs.
    hubs = links.groupBy(F.col("contact_id").alias("id")).agg(
        F.min("organization_id").alias("hub")
    )
    links_with_hub = add_lookup_columns(
        links, "contact_id", scratch.store(hubs), b="hub"
    )
    edges = (
        links_with_hub.selectExpr("organization_id AS a", "b")
        .where("a != b")
        .distinct()
    )

    members = connected_components(edges, scratch)
    groups = (
        members.groupBy("component")
        .agg(F.min("id"), F.count("*"))
        .toDF("id", "first", "size")
    )
    grouped = add_lookup_columns(
        members, "component", scratch.store(groups), first="first", size="size"
    )
    return organizations.join(grouped, "id", "left").selectExpr(
        "id AS organization_id",
        "coalesce(first, id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, precision: int = 14
) -> DataFrame:
    """Estimate all-time distinct deals, organizations and contacts per campaign and overall.

    The counts come from HyperLogLog sketches with `2 ** precision` buckets, which have a standard
    error of 0.8 percent at the default precision. Only the sketches are shuffled.
    """
    versions = export_rows(
        InputFolder(spark, data_dir).read(tables.DEAL_EXPORT),
        campaign_id=deal_fields.CAMPAIGN,
        organization_id=deal_fields.ORGANIZATION,
        contact_ids=deal_fields.CONTACTS,
    )
    entities = ("deal", "organization", "contact")
    sketches = Scratch(spark).store(
        versions.where("campaign_id != ''")
        .withColumn("contact_id", F.explode_outer("contact_ids"))
        .groupBy("campaign_id")
        .agg(
            *(
                F.hll_sketch_agg(F.expr(f"nullif({e}_id, '')"), precision).alias(e)
                for e in entities
            )
        )
    )
    overall = sketches.agg(*(F.hll_union_agg(e).alias(e) for e in entities))
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        "campaign_id",
        F.isnull("campaign_id").alias("is_total"),
        *(
            F.expr(f"coalesce(hll_sketch_estimate({e}), 0) AS {e}_count")
            for e in entities
        ),
    )
