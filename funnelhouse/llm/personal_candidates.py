"""Find candidate PII spans in text. Uses only DataFrame functions.

*Base* spans pass strict validation and are always treated as PII. The other candidates are
*proposals*, which match looser patterns and are scored by the classifier.

The patterns run in linear time. Possessive quantifiers avoid recursion in the regex engine, and
lookbehinds stop it from retrying every suffix of a long run of characters.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.llm.expressions import let, prefix_scan, total

CONTEXT_CHARS = 32

_MAILBOX = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NAME_WORD = r"\p{Lu}\p{Ll}{1,24}+"
# Salutations and other words that precede a name but are not part of it.
_LEAD_IN = (
    "Ask|Call|Contact|Dear|Email|Frau|Hello|Herr|Hi|Madame|Monsieur|Señora?|Thanks|The"
)
STREET_TYPES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(i % 2 == 1, doubled).otherwise(digit).cast("int")

    return total(F.transform(F.split(F.reverse(digits), ""), luhn_term)) % 10 == 0


def _is_card(value: Column) -> Column:
    return F.length(extract_digits(value)).between(14, 19) & _passes_luhn(
        extract_digits(value)
    )


# Maps each PII kind to (pattern, validator), in tie-breaking order.
BASE_DETECTORS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(10, 15),
    ),
}

# Proposal pattern for each PII kind, in the order they are tried at each offset.
PROPOSAL_PATTERNS = {
    "email": (
        r"[\w.+-]{1,64}+ ?[\[(](?:at|AT)[\])] ?"
        r"[\w-]{1,63}+(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)\w{1,63}+){1,4}"
    ),
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "birth_date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
    "phone": r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}",
    "address": rf"[0-9]{{1,5}} (?:{_NAME_WORD} ){{1,3}}(?:{STREET_TYPES})",
    "person": rf"(?!(?:{_LEAD_IN}) ){_NAME_WORD}(?: \p{{Lu}}\.)? {_NAME_WORD}",
    "secret": r"(?=[A-Za-z_-]{0,63}+[0-9])(?=[0-9_-]{0,63}+[A-Za-z])[\w-]{8,256}+",
}
PII_KINDS = list(BASE_DETECTORS | PROPOSAL_PATTERNS)
_ANY_PROPOSAL = rf"(?<![\p{{L}}0-9_])(?:{'|'.join(PROPOSAL_PATTERNS.values())})(?![\p{{L}}0-9_]|[.-][0-9])"


def _find_regex_spans(
    text: Column, pattern: str, get_kind: Callable[[Column], Column], is_base: bool
) -> Column:
    """Return the leftmost non-overlapping matches as spans, with offsets in code points."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                get_kind(matches[i]).alias("kind"),
                end.alias("end"),
                F.lit(is_base).alias("is_base"),
                matches[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
            )

        offset_deltas = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(offset_deltas), build_span)

    def locate_matches(matches: Column) -> Column:
        gaps_expr = F.when(F.size(matches) > 0, F.split(text, pattern))
        return let(gaps_expr, lambda gaps: build_spans(matches, gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _find_base_spans(text: Column, kind: str) -> Column:
    pattern, is_valid = BASE_DETECTORS[kind]
    search_text = (
        F.when(text.contains("@"), text).otherwise("") if kind == "email" else text
    )
    spans = _find_regex_spans(
        search_text, pattern, lambda value: F.lit(PII_KINDS.index(kind)), is_base=True
    )
    return F.filter(spans, lambda span: is_valid(span["value"]))


def _proposed_kind(value: Column) -> Column:
    matching_kinds = (
        F.when(value.rlike(f"^(?:{p})$"), PII_KINDS.index(kind))
        for kind, p in PROPOSAL_PATTERNS.items()
    )
    return F.coalesce(*matching_kinds)


def find_candidate_spans(text: Column) -> Column:
    """Return the base spans in non-null `text`, plus the proposals that do not overlap them.

    Each span has `start`, `kind` (an index into `PII_KINDS`), `end`, `is_base`, `value` and
    `before` (the preceding context). Spans are sorted by start and kind.
    """

    def drop_overlapping_proposals(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            overlaps = (F.get(max_ends, i - 1) > span["start"]) | (
                F.get(spans, i + 1)["start"] < span["end"]
            )
            return span["is_base"] | ~overlaps.eqNullSafe(True)

        return F.filter(spans, should_keep)

    proposals = _find_regex_spans(text, _ANY_PROPOSAL, _proposed_kind, is_base=False)
    candidates = F.sort_array(
        F.concat(*(_find_base_spans(text, kind) for kind in BASE_DETECTORS), proposals)
    )
    return let(
        candidates,
        lambda spans: let(
            prefix_scan(spans["end"], F.greatest),
            lambda ends: drop_overlapping_proposals(spans, ends),
        ),
    )
