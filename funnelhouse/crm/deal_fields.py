"""Field definitions for deal records. The CRM exposes several under more than one JSON path."""

from funnelhouse.functions.casts import parse_amount, parse_timestamp
from funnelhouse.functions.fields import elements, first_truthy, money_text, text

# JSON path variants for each fact column, in order of precedence.
FIELD_PATH_VARIANTS = {
    "pipeline_id": ("pipeline_id", "deal_pipeline.id", "pipeline.id"),
    "stage_id": ("stage_id", "deal_stage.id", "deal_stage_id"),
    "owner_id": ("owner_id", "user_id", "user.id", "owner.id"),
    "won_at": ("closed_at", "win_time"),
    "amount": ("total_price", "amount"),
}

NAME = text("name")
STATUS = text("status")
FUNNEL = text(*FIELD_PATH_VARIANTS["pipeline_id"])
STAGE = text(*FIELD_PATH_VARIANTS["stage_id"])
OWNER = text(*FIELD_PATH_VARIANTS["owner_id"])
SOURCE = text("source_id")
CAMPAIGN = text("campaign_id")
ORGANIZATION = text("organization_id")
CONTACTS = elements("contact_ids")
PRODUCTS = elements("product_ids")

CREATED_AT = text("created_at").typed(parse_timestamp)
UPDATED_AT = text("updated_at").typed(parse_timestamp)
CLOSED_AT = text(*FIELD_PATH_VARIANTS["won_at"]).typed(parse_timestamp)
AMOUNT = money_text(*FIELD_PATH_VARIANTS["amount"]).typed(parse_amount)

# Fact columns that are cast from strings and can therefore fail to parse.
TYPED_FIELDS = {
    "created_at": CREATED_AT,
    "updated_at": UPDATED_AT,
    "won_at": CLOSED_AT,
    "amount": AMOUNT,
}

# The fact table's optional foreign keys.
OPTIONAL_KEYS = {
    "owner_id": OWNER,
    "source_id": SOURCE,
    "campaign_id": CAMPAIGN,
    "organization_id": ORGANIZATION,
}

# Validation for the fact table checks only the first two path variants of funnel and stage.
FUNNEL_STAGE_FIELDS = {
    "pipeline_id": text("pipeline_id", "deal_pipeline.id"),
    "stage_id": text("stage_id", "deal_stage.id"),
}

# Columns stored alongside a raw deal's payload. Unlike the fact table's keys, these skip falsy
# values ('', 0 and false), and the owner is never read from `owner_id`.
PROMOTED_FIELDS = {
    "updated_at": UPDATED_AT,
    "status": STATUS,
    "pipeline_id": first_truthy(*FIELD_PATH_VARIANTS["pipeline_id"]),
    "stage_id": first_truthy(*FIELD_PATH_VARIANTS["stage_id"]),
    "owner_id": first_truthy("user_id", "user.id", "owner.id"),
}
