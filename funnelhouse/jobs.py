"""Entry points for all jobs. Each takes a session and an input folder, and returns a DataFrame."""

from funnelhouse.audits.export import (
    approx_arrival_lag,
    approx_hot_keys,
    fallback_field_usage,
    late_data_overlap,
    missed_late_changes,
    out_of_order_overwrites,
    reconcile_export,
    unreadable_deal_values,
)
from funnelhouse.audits.integrity import check_integrity
from funnelhouse.audits.landings import (
    payload_schema_drift,
    run_change_counts,
    stale_ongoing_deals,
    vanished_records,
)
from funnelhouse.audits.raw_deals import (
    dangling_references,
    deal_fact_changes,
    late_dimension_repair,
    promoted_key_mismatches,
    rejected_deals,
)
from funnelhouse.audits.runs import (
    advance_watermark,
    last_successful_run,
    run_health_daily,
    sync_outages,
)
from funnelhouse.learning.deal_models import deal_amount_model, deal_win_model
from funnelhouse.learning.recommendations import product_recommendations
from funnelhouse.plans.export_loads import (
    backfill_from_export,
    sync_deal_products_from_export,
    sync_deals_from_export,
    sync_lost_deals,
)
from funnelhouse.plans.export_selections import (
    order_deal_feed,
    select_deals_by_product,
    select_incremental_deals,
    select_won_window,
)
from funnelhouse.plans.normalization import (
    normalize_contacts,
    normalize_deal_contacts,
    normalize_deals,
    normalize_organizations,
    normalize_products,
    normalize_users,
    promote_deal_keys,
)
from funnelhouse.plans.page_loads import (
    prune_deal_products,
    sync_campaigns,
    sync_contacts,
    sync_deal_products,
    sync_deals,
    sync_funnel_stages,
    sync_funnels,
    sync_organizations,
    sync_products,
    sync_sources,
    sync_users,
)
from funnelhouse.plans.publishing import publish_warehouse
from funnelhouse.plans.requests import plan_next_requests
from funnelhouse.plans.restart_drill import sync_run_restart
from funnelhouse.plans.scans import (
    count_children,
    count_loaded_rows,
    scan_failed_scopes,
    scan_pages,
    scan_product_deals,
    scan_resources,
    union_deal_feeds,
)
from funnelhouse.plans.views import refresh_custom_view, refresh_deal_metrics
from funnelhouse.plans.worker import sync_first_load, sync_run
from funnelhouse.reports.accounts import (
    account_groups,
    approx_campaign_reach,
    job_title_deals,
)
from funnelhouse.reports.cohorts import deal_cohort_outcomes
from funnelhouse.reports.deals import (
    approx_amount_quantiles,
    deal_report_wide,
    open_deal_aging,
    source_campaign_rollup,
)
from funnelhouse.reports.duplicates import duplicate_organizations
from funnelhouse.reports.history import (
    deal_stage_history,
    open_deals_month_end,
    stage_conversion,
    stage_win_probability,
)
from funnelhouse.reports.products import product_pairs, product_revenue
from funnelhouse.reports.revenue import (
    organization_revenue_ranking,
    owner_leaderboard,
    won_revenue_rolling,
)
from funnelhouse.streaming.activity import stream_deal_activity, stream_status_changes
from funnelhouse.streaming.deals import (
    stream_deal_metrics,
    stream_normalize_deals,
    stream_upsert_raw_deals,
)
from funnelhouse.streaming.repair import stream_late_dimension_repair
from funnelhouse.streaming.runs import stream_run_watermarks, stream_sync_runs

__all__ = [
    "account_groups",
    "advance_watermark",
    "approx_amount_quantiles",
    "approx_arrival_lag",
    "approx_campaign_reach",
    "approx_hot_keys",
    "backfill_from_export",
    "check_integrity",
    "count_children",
    "count_loaded_rows",
    "dangling_references",
    "deal_amount_model",
    "deal_cohort_outcomes",
    "deal_fact_changes",
    "deal_report_wide",
    "deal_stage_history",
    "deal_win_model",
    "duplicate_organizations",
    "fallback_field_usage",
    "job_title_deals",
    "last_successful_run",
    "late_data_overlap",
    "late_dimension_repair",
    "missed_late_changes",
    "normalize_contacts",
    "normalize_deal_contacts",
    "normalize_deals",
    "normalize_organizations",
    "normalize_products",
    "normalize_users",
    "open_deal_aging",
    "open_deals_month_end",
    "order_deal_feed",
    "organization_revenue_ranking",
    "out_of_order_overwrites",
    "owner_leaderboard",
    "payload_schema_drift",
    "plan_next_requests",
    "product_pairs",
    "product_recommendations",
    "product_revenue",
    "promote_deal_keys",
    "promoted_key_mismatches",
    "prune_deal_products",
    "publish_warehouse",
    "reconcile_export",
    "refresh_custom_view",
    "refresh_deal_metrics",
    "rejected_deals",
    "run_change_counts",
    "run_health_daily",
    "scan_failed_scopes",
    "scan_pages",
    "scan_product_deals",
    "scan_resources",
    "select_deals_by_product",
    "select_incremental_deals",
    "select_won_window",
    "source_campaign_rollup",
    "stage_conversion",
    "stage_win_probability",
    "stale_ongoing_deals",
    "stream_deal_activity",
    "stream_deal_metrics",
    "stream_late_dimension_repair",
    "stream_normalize_deals",
    "stream_run_watermarks",
    "stream_status_changes",
    "stream_sync_runs",
    "stream_upsert_raw_deals",
    "sync_campaigns",
    "sync_contacts",
    "sync_deal_products",
    "sync_deal_products_from_export",
    "sync_deals",
    "sync_deals_from_export",
    "sync_first_load",
    "sync_funnel_stages",
    "sync_funnels",
    "sync_lost_deals",
    "sync_organizations",
    "sync_outages",
    "sync_products",
    "sync_run",
    "sync_run_restart",
    "sync_sources",
    "sync_users",
    "union_deal_feeds",
    "unreadable_deal_values",
    "vanished_records",
    "won_revenue_rolling",
]
