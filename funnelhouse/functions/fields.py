"""Extract fields from the JSON string in a `payload` column.

Fields are extracted as strings: JSON strings are unquoted and other values are serialized, so the
number 7 and "7" are the same id. A field is null if it is missing or JSON null, or if its parent
or the payload is not a JSON object. A path such as `user.id` refers to a nested field.

Spark reformats numbers: 7.0 may become 7, and 12345678.50 may become 1.23456785E7. The few
payloads with a field that may be affected are reparsed with their non-integer numbers quoted.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions import json_text

_PARSED, _EXACT = "_parsed", "_exact"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'malformed')"
)

# A double is formatted without an exponent only below 10^7. In that range it is within 10^-9 of
# the original number, so a string matching this pattern agrees with it to six decimal places.
_DOUBLE_SAFE_PATTERN = r"^-?\d*(\.\d{1,6})?\z"

# Matches a possibly reformatted number on its own line.
_NUMBER_PATTERN = r'\n(?:-?\d++(?:\.\d++)?(?:E-?\d++)?|"?-?Infinity"?)\n'


@dataclass(frozen=True)
class Field:
    """Defines how to extract a column from a payload, and which values may trigger a reparse."""

    sql: str
    suspects: str
    text_members: tuple[str, ...] = ()
    variant_members: tuple[str, ...] = ()
    convert: Callable[[str], Column] | None = None

    def typed(self, convert: Callable[[str], Column]) -> "Field":
        """Return a copy of this field that applies a conversion such as `casts.parse_timestamp`."""
        return replace(self, convert=convert)


def _top_level_key(path: str) -> str:
    return path.partition(".")[0]


def _variant_value_sql(path: str) -> str:
    key, _, nested_path = path.partition(".")
    value = f"{_PARSED}.record.`{key}`"
    return f"try_variant_get({value}, '$.{nested_path}')" if nested_path else value


def _text(path: str) -> str:
    return f"cast({_variant_value_sql(path)} AS string)"


def _exact_value_sql(path: str, kind: str = "string") -> str:
    return f"try_variant_get({_EXACT}, '$.{path}', '{kind}')"


def _coalesce_paths(path_to_sql: Callable[[str], str], paths: tuple[str, ...]) -> str:
    return f"coalesce({', '.join(map(path_to_sql, paths))})"


def _exact_text_or_fallback(exact: str, fallback: str) -> str:
    """Prefer the reparsed value, except for objects and arrays, where reparsing adds quotes."""
    return f"if({_EXACT} IS NULL OR left({fallback}, 1) IN ('{{', '['), {fallback}, {exact})"


def text(*paths: str) -> Field:
    """Extract the first non-null value among the paths. An empty string counts as a value."""
    first_pass = _coalesce_paths(_text, paths)
    # Only variants drop a zero fractional part, so integers parsed as strings need no reparse.
    are_strings = " AND ".join(
        f"typeof({_variant_value_sql(path)}) = 'string'" for path in paths
    )
    is_exact = f"NOT (contains({first_pass}, '.') OR contains({first_pass}, 'Infinity') OR {first_pass} = '0')"
    return Field(
        _exact_text_or_fallback(_coalesce_paths(_exact_value_sql, paths), first_pass),
        f"if({are_strings} AND {is_exact}, NULL, {first_pass})",
        text_members=tuple(path for path in paths if "." not in path),
        variant_members=tuple(_top_level_key(path) for path in paths if "." in path),
    )


def first_truthy(*paths: str) -> Field:
    """Extract the first truthy value among the paths, falling back to the last path's value."""
    *values, fallback = (
        _exact_text_or_fallback(_exact_value_sql(path), _text(path)) for path in paths
    )
    cases = (
        f"WHEN {json_text.is_truthy(_variant_value_sql(p))} THEN {v}"
        for p, v in zip(paths, values)
    )
    return Field(
        f"CASE {' '.join(cases)} ELSE {fallback} END",
        ", ".join(map(_text, paths)),
        variant_members=tuple(map(_top_level_key, paths)),
    )


def elements(key: str) -> Field:
    """Extract an array's elements as strings. Non-array values become null."""
    first_pass = f"try_cast({_variant_value_sql(key)} AS array<string>)"
    sql = f"coalesce({_exact_value_sql(key, 'array<string>')}, {first_pass})"
    return Field(sql, first_pass, variant_members=(key,))


def money_text(*keys: str) -> Field:
    """Like `text`, but faster: a number may be reformatted as long as the amount is unchanged."""
    first_pass = _coalesce_paths(_text, keys)
    unsafe_value = (
        f"if({first_pass} NOT RLIKE r'{_DOUBLE_SAFE_PATTERN}', {first_pass}, NULL)"
    )
    return replace(text(*keys), suspects=unsafe_value)


def may_contain_word(word: str) -> Column:
    """Prefilter for payloads that may contain a JSON string equal to the alphabetic `word`.

    Much cheaper than parsing. There are no false negatives, since JSON can only encode a letter
    literally or as a Unicode escape.
    """
    return F.col("payload").contains(f'"{word}"') | F.col("payload").contains("\\u")


def read_fields(df: DataFrame, **fields: Field) -> DataFrame:
    """Add or replace one column per field. Each payload is parsed once, for these fields only."""
    field_types = {
        name: "string" for field in fields.values() for name in field.text_members
    }
    field_types |= {
        name: "variant" for field in fields.values() for name in field.variant_members
    }
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in field_types.items()
    )
    # Spark stops parsing after the first value. Append an end marker to detect trailing content.
    wrapped_json = """concat('{"record":', payload, ',"is_whole":true}')"""
    outer_schema = f"record struct<{schema}>, is_whole boolean, malformed string"
    is_valid = f"{_PARSED}.is_whole AND {_PARSED}.malformed IS NULL"

    # Predicate pushdown would duplicate a projected parse in every pushed filter. Use explode as
    # a barrier: Spark cannot push a filter below the generator that produces the filtered value.
    parse_sql = f"explode(array(from_json({wrapped_json}, '{outer_schema}', {_STRICT_JSON_OPTIONS})))"
    string_cols = {
        name: F.expr(f"if({is_valid}, {field.sql}, NULL)")
        for name, field in fields.items()
    }
    typed_cols = {
        name: field.convert(name) for name, field in fields.items() if field.convert
    }
    reparse_candidates = ", ".join(field.suspects for field in fields.values())
    needs_reparse = (
        rf"concat_ws('\n', '', {reparse_candidates}, '') RLIKE r'{_NUMBER_PATTERN}'"
    )
    reparse_sql = f"try_parse_json({json_text.quote_fractions('payload')})"
    parsed = df.withColumn(_PARSED, F.expr(parse_sql))
    parsed = parsed.withColumn(
        _EXACT, F.expr(f"explode(array(if({needs_reparse}, {reparse_sql}, NULL)))")
    )
    return parsed.withColumns(string_cols).drop(_PARSED, _EXACT).withColumns(typed_cols)
