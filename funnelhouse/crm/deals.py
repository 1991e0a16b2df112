"""Validate deal records and parse them into the fact table's columns."""

from dataclasses import replace

from pyspark.sql import DataFrame

from funnelhouse.crm import deal_fields, dimensions
from funnelhouse.functions.fields import Field, read_fields
from funnelhouse.operators.lookups import add_lookup_columns, nullify_unmatched
from funnelhouse.sources.tables import DEALS, Store

_MISSING_FIELD_REASON_SQL = """CASE
    WHEN pipeline_id IS NULL THEN 'no_pipeline_id'
    WHEN stage_id IS NULL THEN 'no_stage_id'
    WHEN coalesce(created_at_text, '') = '' THEN 'no_created_at'
    WHEN coalesce(updated_at_text, '') = '' THEN 'no_updated_at'
END"""
_INVALID_STAGE_REASON_SQL = """CASE
    WHEN funnel_of_stage IS NULL THEN 'unknown_stage'
    WHEN funnel_of_stage != pipeline_id THEN 'stage_mismatch'
END"""
_IS_ADMITTED_SQL = "gap IS NULL AND misplacement IS NULL AS is_admitted"


def cast_failed_sql(column: str) -> str:
    """Build a SQL predicate for validated deals whose non-empty raw value failed to cast."""
    return f"({column}_text != '' AND {column} IS NULL)"


def _describe_first_cast_failure(description: str) -> str:
    cases = [
        f"WHEN {cast_failed_sql(column)} THEN {description.format(column=column)}"
        for column in deal_fields.TYPED_FIELDS
    ]
    return f"CASE {' '.join(cases)} END"


def _extract_raw_fields(records: DataFrame, **extra_fields: Field) -> DataFrame:
    typed_fields = deal_fields.TYPED_FIELDS
    extracted = read_fields(
        records,
        name=deal_fields.NAME,
        status=deal_fields.STATUS,
        **deal_fields.FUNNEL_STAGE_FIELDS,
        **deal_fields.OPTIONAL_KEYS,
        **{
            f"{name}_text": replace(field, convert=None)
            for name, field in typed_fields.items()
        },
        **extra_fields,
    )
    return extracted.selectExpr("*", f"{_MISSING_FIELD_REASON_SQL} AS gap")


def _validate_stage(deals: DataFrame, store: Store) -> DataFrame:
    stages = dimensions.STAGES.members(store)
    joined = add_lookup_columns(
        deals, "stage_id", stages, funnel_of_stage="pipeline_id"
    )
    return joined.selectExpr("*", f"{_INVALID_STAGE_REASON_SQL} AS misplacement").drop(
        "funnel_of_stage"
    )


def _cast_fields(extracted: DataFrame) -> DataFrame:
    typed = extracted.withColumns(
        {
            name: field.convert(f"{name}_text")
            for name, field in deal_fields.TYPED_FIELDS.items()
        }
    )
    cast_error_sql = _describe_first_cast_failure(
        """'{column} "' || {column}_text || '"'"""
    )
    return typed.selectExpr("*", f"{cast_error_sql} AS unreadable")


def parse_deals(records: DataFrame) -> DataFrame:
    """Parse deal payloads for loading. The result depends on no other table, so it can be cached.

    Returns the fact columns, `unreadable`, `contact_ids` and `gap` (why a record is incomplete).
    """
    extracted = _extract_raw_fields(
        records.select("id", "payload"), contact_ids=deal_fields.CONTACTS
    )
    return _cast_fields(extracted).select(
        *DEALS.columns, "gap", "unreadable", "contact_ids"
    )


def with_admitted_flag(parsed: DataFrame, store: Store) -> DataFrame:
    """Add `is_admitted`, as defined in `validate_deals`, to the output of `parse_deals`."""
    return (
        _validate_stage(parsed, store)
        .selectExpr("*", _IS_ADMITTED_SQL)
        .drop("gap", "misplacement")
    )


def validate_deals(
    records: DataFrame, store: Store, **extra_fields: Field
) -> DataFrame:
    """Add the fact columns and validation results to each deal, without raising on bad data.

    - `is_complete`: the record has a funnel, a stage, and creation and update timestamps.
    - `is_admitted`: it is complete, and its stage exists and belongs to its funnel.
    - `unreadable`: describes the first timestamp or amount that failed to cast, if any.
    - `reason`: the rejection reason, otherwise `unreadable_<column>`, or null for a valid deal.

    The raw value of each cast column is kept as `<column>_text`. Optional foreign keys are not
    validated here; see `resolve_optional_keys`.
    """
    typed = _cast_fields(
        _validate_stage(_extract_raw_fields(records, **extra_fields), store)
    )
    cast_failure_reason = _describe_first_cast_failure("'unreadable_{column}'")
    return typed.selectExpr(
        "*",
        "gap IS NULL AS is_complete",
        _IS_ADMITTED_SQL,
        f"coalesce(gap, misplacement, {cast_failure_reason}) AS reason",
    ).drop("gap", "misplacement")


def resolve_optional_keys(deals: DataFrame, store: Store) -> DataFrame:
    """Null out owner, source, campaign and organization keys not (yet) in their dimension."""
    for column, dimension in dimensions.DIMENSIONS_BY_OPTIONAL_KEY.items():
        deals = nullify_unmatched(deals, column, dimension.members(store))
    return deals
