"""Labeling functions that vote on a candidate span: 1 (PII), -1 (not PII) or 0 (abstain)."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.llm.personal_candidates import PII_KINDS, STREET_TYPES

# Validation patterns for the proposal kinds that have a strict format.
_STRICT_FORMAT_PATTERNS = {
    "email": ".",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    "phone": r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}$",
    "secret": r"^(?=.*[a-z][A-Z])(?=(?:[^0-9]*+[0-9]++){3}).{20,}$",
}
# Placeholder values used in forms and documentation.
_PLACEHOLDER = (
    r"(?i)x{6}|^(?:0\W?){6}|123\W?45\W?678|^127\.0\.0\.1$|^no-?reply@|your[_-]"
)

# Common given names and surnames in English, French, German and Spanish.
_GIVEN_NAMES = (
    """Alice Ana Andreas Anna Anne Antonio Barbara Bob Carlos Carmen Charles Claire
Daniel David Elena Elizabeth Emily Emma François Hans Isabel Jacques James Jane Javier Jean Jennifer
Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria María
Marie Mark Mary Matthew Michael Michel Monika Nathalie Patricia Paul Peter Pierre Richard Robert
Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang""".split()
)
_SURNAMES = """Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia
García González Hoffmann Jackson Johnson Jones Laurent Lee Lefebvre López Martin Martínez Meyer
Miller Moore Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt Schneider Smith Taylor Thompson
Wagner Weber White Williams Wilson""".split()
# Known terms within a value: TLDs, card issuers, country codes, streets, surnames and key prefixes.
_KNOWN_TERMS = {
    "email": r"\b(?:com|de|edu|es|fr|gov|net|org|uk)$",
    "card": r"^(?:3[47]|4|5[1-5]|6011|65)",
    "phone": r"^\+(?:1|33|34|41|43|44|49|52)",
    "address": rf" (?:{STREET_TYPES})$",
    "person": rf" (?:{'|'.join(_SURNAMES)})$",
    "secret": r"^(?:AIza|AKIA|ASIA|gh[opsu]_|glpat-|sk[_-]|xox[abp]-)",
}
# Words indicating that a capitalised phrase is not a person's name.
_COMMON_NOUNS = """Agreement Airport Bank Church City College Commons Company Foundation Hospital
Inc Institute License Museum Park Public School Software Station University Version""".split()

# Context keywords that appear shortly before each kind of PII.
_PII_CUES = {
    "email": "contact|correo|courriel|e-?mail|write",
    "ip": "client|host|ip|login|visitor",
    "card": "amex|card|carte|karte|mastercard|tarjeta|visa",
    "phone": "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone",
    "iban": "account|compte|cuenta|iban|konto|transfer",
    "national_id": "social security|ssn|tax id",
    "birth_date": "birth|birthday|born|dob|geboren|nacid[oa]|née? le",
    "address": "address|adresse|dirección|lives|ship to",
    "person": "contact|dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|prof|señora?|signed",
    "secret": "api_?key|bearer|key|passwd|password|pwd|secret|token",
}
# Context keywords that precede non-personal identifiers and names.
_NON_PII_CUES = (
    "build|checksum|commit|invoice|isbn|md5|model|order|release|sha[0-9]*|sku|version"
)


def _vote(is_for: Column | bool = False, is_against: Column | bool = False) -> Column:
    return F.when(F.lit(is_for), 1).when(F.lit(is_against), -1).otherwise(0)


def _is_kind(span: Column, kind: str) -> Column:
    return span["kind"] == PII_KINDS.index(kind)


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    matches = (
        F.when(_is_kind(span, kind), span[field].rlike(p))
        for kind, p in patterns.items()
    )
    return F.coalesce(*matches)


def _build_cue_pattern(cues: str) -> str:
    """Build a regex for a trailing cue, followed only by a few filler words and separators."""
    filler = "address|am|at|is|ist|me|no|number|on|to|us"
    return rf"(?iu)(?<!\p{{L}})(?:{cues})(?:[ _](?:{filler})){{0,2}}[^\p{{L}}\p{{N}}]{{1,6}}$"


def _label_strict_format(span: Column) -> Column:
    return _vote(
        span["is_base"] | _matches_kind_pattern(span, "value", _STRICT_FORMAT_PATTERNS)
    )


def _label_account_checksum(span: Column) -> Column:
    """Vote on the ISO 7064 checksum: with letters as 10-35, the rotated IBAN must be 1 mod 97."""

    def update_remainder(acc: Column, character: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(
        F.replace(span["value"], F.lit(" ")), "^(.{4})(.*)$", "$2$1"
    )
    is_valid = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    return F.when(_is_kind(span, "iban"), _vote(is_valid, True)).otherwise(0)


def _label_placeholder(span: Column) -> Column:
    return _vote(is_against=span["value"].rlike(_PLACEHOLDER))


def _label_given_name(span: Column) -> Column:
    return _vote(
        _is_kind(span, "person")
        & span["value"].rlike(f"^(?:{'|'.join(_GIVEN_NAMES)}) ")
    )


def _label_known_term(span: Column) -> Column:
    return _vote(_matches_kind_pattern(span, "value", _KNOWN_TERMS))


def _label_common_noun(span: Column) -> Column:
    has_common_noun = span["value"].rlike(rf"\b(?:{'|'.join(_COMMON_NOUNS)})\b")
    return _vote(is_against=_is_kind(span, "person") & has_common_noun)


def _label_pii_cue(span: Column) -> Column:
    return _vote(
        _matches_kind_pattern(
            span, "before", {k: _build_cue_pattern(c) for k, c in _PII_CUES.items()}
        )
    )


def _label_non_pii_cue(span: Column) -> Column:
    follows_article = _is_kind(span, "person") & span["before"].rlike(r"(?i)\bthe $")
    return _vote(
        is_against=follows_article
        | span["before"].rlike(_build_cue_pattern(_NON_PII_CUES))
    )


LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_strict_format": _label_strict_format,
    "regex_account_checksum": _label_account_checksum,
    "regex_placeholder": _label_placeholder,
    "gazetteer_given_name": _label_given_name,
    "gazetteer_known_term": _label_known_term,
    "gazetteer_common_noun": _label_common_noun,
    "context_cue": _label_pii_cue,
    "context_impersonal_cue": _label_non_pii_cue,
}
