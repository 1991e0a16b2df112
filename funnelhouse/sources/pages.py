"""Parse landed API pages into records.

A *request* consists of the pages for one run, resource, scope and shard, from page 1 through the
first final page: a top-level array, or an object without a truthy `links.next`. Pages outside that
range are ignored. A *listing* is all requests for one run, resource and scope. An error in any
request fails the whole listing, because a partial result is indistinguishable from deletions.

Bodies are parsed without a shuffle. Only page headers are shuffled to find the end of each request,
and no step collects a whole request or listing in one task. Records are then filtered by an
anti-join against the small set of skipped page IDs.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions import json_text
from funnelhouse.scratch import Scratch

LISTING_KEY = ["run_at", "resource", "scope"]
REQUEST_KEY = [*LISTING_KEY, "shard"]
PAGE_KEY = [*REQUEST_KEY, "page_no"]
_REQUEST_COLUMNS = [*REQUEST_KEY, "end_page", "reason", "error", "failure"]

# Resources listed once per parent, with the parent ID as their scope.
CHILD_RESOURCES = ("pipeline_stages", "deal_products")

# The number of records in a full page.
PAGE_SIZE = 200

# The expressions below reference the raw `body` or `page`, the parsed body wrapped in an array.
_IS_COMPLETE_JSON = json_text.is_single_json_value("page")
_IS_OBJECT = "try_variant_get(page, '$[0]', 'struct<links:variant>') IS NOT NULL"
_IS_ARRAY = "try_variant_get(page, '$[0]', 'array<struct<id:string>>') IS NOT NULL"
_FRACTIONAL_VALUE_PATTERN = r"\s*+:\s*+(?:-0|-?\d++[.eE])"
# A regex with a literal prefix is much faster, and bodies rarely Unicode-escape "i" or "d".
_HAS_ID_WITH_FRACTION = rf"""if(contains(body, r'\u006'),
    body RLIKE r'"(?:i|\\u0069)(?:d|\\u0064)"{_FRACTIONAL_VALUE_PATTERN}',
    body RLIKE r'"id"{_FRACTIONAL_VALUE_PATTERN}')"""


def _records_expr(element_type: str, page: str = "page") -> str:
    """Build SQL that extracts a page's records from `data` or from a top-level array."""
    return (
        f"coalesce(try_variant_get({page}, '$[0].data', 'array<{element_type}>'), "
        f"try_variant_get({page}, '$[0]', 'array<{element_type}>'), array())"
    )


def _ids() -> str:
    """Build SQL that extracts IDs as strings, quoting decimals so that 7.0 does not become 7."""
    quoted_page = json_text.parse_with_end_marker(json_text.quote_fractions("body"))
    exact_expr = _records_expr("struct<id:string>", quoted_page)
    fast_expr = _records_expr("struct<id:string>")
    return f"if({_HAS_ID_WITH_FRACTION}, {exact_expr}, {fast_expr}).id"


def _payloads_expr() -> str:
    """Build SQL that extracts JSON records from the body, which is faster than serializing variants."""

    def extract_payloads(body: str) -> str:
        object_expr = f"""if({_IS_OBJECT}, {body}, concat('{{"data":', {body}, '}}'))"""
        return f"coalesce(from_json({object_expr}, 'data array<string>').data, array())"

    escaped_payloads = extract_payloads(json_text.escape_unstable_numbers("body"))
    exact_expr = (
        f"transform({escaped_payloads}, item -> {json_text.unescape_numbers('item')})"
    )
    return f"if({json_text.may_contain_unstable_number('body')}, {exact_expr}, {extract_payloads('body')})"


def _fingerprints_expr() -> str:
    """Build SQL for the `xxhash64` of each record's `json_text.canonicalize_json` form."""
    normalized_page = json_text.parse_with_end_marker(
        json_text.normalize_wide_numbers("body")
    )
    needs_normalization = json_text.may_contain_wide_number("body")
    serialized = f"if({needs_normalization}, {_records_expr('string', normalized_page)}, {_records_expr('string')})"
    return f"transform({serialized}, item -> xxhash64(item))"


# Optional record fields a scan can extract in addition to the ID, each as one array per page.
RECORD_DETAILS = {
    "payload": _payloads_expr(),
    "fingerprint": _fingerprints_expr(),
    "member_types": f"""transform({_records_expr("map<string,variant>")},
        item -> transform_values(item, (name, value) -> {json_text.type_name("value")}))""",
}


def is_listing(resource: str, *scopes: str) -> Column:
    """Return a predicate matching the resource and, if given, any of the scopes."""
    resource_filter = F.col("resource") == resource
    return resource_filter & F.col("scope").isin(*scopes) if scopes else resource_filter


def parse_pages(pages: DataFrame, details: tuple[str, ...] = ()) -> DataFrame:
    """Parse each page body into a failure reason, a final-page flag and arrays of record fields."""
    parsed = pages.selectExpr(
        "*", f"explode(array({json_text.parse_with_end_marker('body')})) AS page"
    )
    parsed = parsed.selectExpr("*", f"{_ids()} AS id")
    has_next = json_text.is_truthy("try_variant_get(page, '$[0].links.next')")
    return parsed.selectExpr("*", "size(array_compact(id)) AS record_count").selectExpr(
        *PAGE_KEY,
        "error",
        f"""CASE
            WHEN error IS NOT NULL THEN 'request_error'
            WHEN NOT ({_IS_COMPLETE_JSON} AND ({_IS_OBJECT} OR {_IS_ARRAY})) THEN 'bad_body'
            WHEN resource != 'deal_products' AND record_count < size(id) THEN 'missing_id'
        END AS reason""",
        f"NOT {has_next} AS is_final",
        "record_count",
        "id",
        *(f"{RECORD_DETAILS[name]} AS {name}" for name in details),
    )


def get_request_outcomes(parsed: DataFrame) -> DataFrame:
    """Return one row per request with its `end_page`, plus `reason` and `error` if it failed.

    Each landed page implies that page 1 and the next page are expected. The request ends at the
    first page that is missing, invalid or final.
    """
    expected_pages = parsed.selectExpr(
        *REQUEST_KEY, "explode(array(1L, try_add(page_no, 1))) AS page_no"
    )
    page_statuses = (
        parsed.select(*PAGE_KEY, "is_final", "reason", "error")
        .unionByName(expected_pages, allowMissingColumns=True)
        .where("page_no >= 1")
        .groupBy(PAGE_KEY)
        .agg(*(F.max(name).alias(name) for name in ("is_final", "reason", "error")))
        .withColumn("reason", F.expr("if(is_final IS NULL, 'missing_page', reason)"))
    )
    return (
        page_statuses.where("is_final OR reason IS NOT NULL")
        .groupBy(REQUEST_KEY)
        .agg(
            F.expr(
                "min_by(struct(page_no AS end_page, reason, error), page_no) AS ending"
            )
        )
        .select(*REQUEST_KEY, "ending.*")
    )


def _build_page_headers(parsed: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each page's `page_id` and key, with its request's columns if the listing succeeded."""
    return parsed.select("page_id", *PAGE_KEY).join(
        requests.where("failure IS NULL"), REQUEST_KEY, "left"
    )


def _get_skipped_page_ids(parsed: DataFrame, requests: DataFrame) -> DataFrame:
    is_in_range = F.expr("(page_no BETWEEN 1 AND end_page) IS TRUE")
    is_first = F.row_number().over(Window.partitionBy(PAGE_KEY).orderBy("page_id")) == 1
    pages = _build_page_headers(parsed, requests).withColumns(
        {"is_read": is_in_range, "is_first": is_first}
    )
    return pages.where("NOT (is_read AND is_first)").select("page_id")


@dataclass(frozen=True)
class PageScan:
    """The results of `parse_pages` and `get_request_outcomes`, materialized in scratch storage.

    Each request also has its listing's first `failure`, which is null if the listing succeeded.
    `skipped` holds the `page_id` of duplicate and out-of-range pages, and of pages in failed or
    excluded listings.
    """

    pages: DataFrame
    requests: DataFrame
    skipped: DataFrame
    details: tuple[str, ...]
    scratch: Scratch

    @classmethod
    def of(
        cls,
        pages: DataFrame,
        *details: str,
        scratch: Scratch | None = None,
        partition_by: Sequence[str] = (),
        ids_only: Sequence[str] = (),
    ) -> "PageScan":
        """Scan landed pages, extracting each record's ID and the requested `RECORD_DETAILS`.

        Use `partition_by` to partition the stored pages when they will be read in subsets.
        For resources in `ids_only`, details are not computed and read as null.
        """
        scratch = scratch or Scratch(pages.sparkSession)
        parsed = parse_pages(pages, details)
        if ids_only:
            empty_if_ids_only = F.when(F.col("resource").isin(*ids_only), F.array())
            parsed = parsed.withColumns(
                {name: empty_if_ids_only.otherwise(F.col(name)) for name in details}
            )
        parsed = parsed.withColumn("page_id", F.monotonically_increasing_id())
        parsed = scratch.store(parsed, partition_by)
        # Spark would infer this filter on only one side of the join, then compute each separately.
        outcomes = get_request_outcomes(
            parsed.where(" AND ".join(f"{name} IS NOT NULL" for name in LISTING_KEY))
        )
        failure_message = "concat_ws(': ', concat(reason, ' at page ', end_page, ' of shard ', shard), error)"
        first_failure = F.expr(f"min_by({failure_message}, shard) AS failure")
        failures = (
            outcomes.where("reason IS NOT NULL").groupBy(LISTING_KEY).agg(first_failure)
        )
        # Spark can split a skewed listing (many shards) only if both join sides are freshly shuffled.
        requests = scratch.store(
            outcomes.join(failures.hint("rebalance"), LISTING_KEY, "left")
        )
        return cls(
            parsed,
            requests,
            scratch.store(_get_skipped_page_ids(parsed, requests)),
            details,
            scratch,
        )

    def where(self, condition: Column) -> "PageScan":
        """Filter listings by a condition on `run_at`, `resource` and `scope`."""
        pages = self.pages.where(condition)
        requests = self.requests.where(condition)
        return replace(self, pages=pages, requests=requests)

    def join(self, other: DataFrame, on: list[str], how: str) -> "PageScan":
        """Filter listings with a join on listing columns. Added columns propagate to the records."""
        requests = self.requests.join(other, on, how)
        skipped = self.scratch.store(_get_skipped_page_ids(self.pages, requests))
        return replace(self, requests=requests, skipped=skipped)

    def latest_sound(self) -> "PageScan":
        """Keep only the latest successful listing for each resource and scope."""
        latest = self.sound_listings().groupBy("resource", "scope").agg(F.max("run_at"))
        return self.join(
            latest.toDF("resource", "scope", "run_at"), LISTING_KEY, "left_semi"
        )

    def sound_listings(self) -> DataFrame:
        return self.requests.where("failure IS NULL").select(LISTING_KEY).distinct()

    def failed_listings(self) -> DataFrame:
        return (
            self.requests.where("failure IS NOT NULL")
            .select(*LISTING_KEY, "failure")
            .distinct()
        )

    def records(self) -> DataFrame:
        """Return one row per record in successful listings: page key, `pos` in page, `id`, details."""
        record_cols = ["id", *self.details]
        pages = self._pages_read()
        if extra_cols := [
            name for name in self.requests.columns if name not in _REQUEST_COLUMNS
        ]:
            headers = _build_page_headers(self.pages, self.requests).select(
                "page_id", *extra_cols
            )
            pages = pages.join(headers, "page_id")
        return (
            pages.select(
                *PAGE_KEY,
                *extra_cols,
                F.posexplode(F.arrays_zip(*record_cols)).alias("pos", "record"),
            )
            .select(*PAGE_KEY, *extra_cols, "pos", "record.*")
            .where("id IS NOT NULL")
        )

    def listings(self) -> DataFrame:
        """Return one row per listing with `page_count` and `record_count`, or its first `failure`."""
        counts = F.count("*").alias("page_count"), F.sum("record_count").alias(
            "record_count"
        )
        listing_counts = self._pages_read().groupBy(LISTING_KEY).agg(*counts)
        return listing_counts.unionByName(
            self.failed_listings(), allowMissingColumns=True
        )

    def _pages_read(self) -> DataFrame:
        return self.pages.join(self.skipped, "page_id", "left_anti")
