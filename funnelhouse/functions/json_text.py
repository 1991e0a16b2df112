"""SQL fragments that preserve JSON number precision and compare JSON strings by value.

Spark parses some numbers as doubles. This loses precision only for *wide* numbers, which have an
exponent or more than 15 digits. Quoting them before parsing preserves their digits, but costs more
than the parse itself, so it is done only for the few strings that need it. Some other numbers, such
as 1.50, keep their value but not their formatting.
"""

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_INTEGER = r"(?!-0)-?\d++(?![.eE])"
# Decimals whose formatting survives a round trip through a double.
_STABLE_FRACTION = r"-?(?!0\.000)\d{1,7}+\.(?:0|\d{0,7}[1-9])(?![\deE])"
_ROUND_TRIP_SAFE_NUMBER = f"{_INTEGER}|{_STABLE_FRACTION}"
_NARROW_NUMBER = r"-?[\d.]{1,15}+(?![\d.eE])"
_MAYBE_WIDE_NUMBER = r"[:,\[]\s*+-?+(?:[\d.]{16}|[\d.]++[eE])"

# Distinguishes quoted numbers from real strings, and the end of the input from its content.
_SENTINEL = r"\u0000\u0001"
_SENTINEL_PATTERN = _SENTINEL.replace("\\", "\\\\")

# String representations of all falsy JSON values except null and the empty string.
_FALSY_TEXTS = "'false', '0', '0.0', '-0.0', '[]', '{}'"


def _quote_numbers(text: str, *, other_than: str, prefix: str = "") -> str:
    pattern = rf'\G((?:{_STRING}|[^"\d-]++|{other_than})*+)({_NUMBER})'
    return f"""regexp_replace({text}, r'{pattern}', r'$1"{prefix}$2"')"""


def quote_fractions(text: str) -> str:
    """Quote every number in the JSON string except plain integers."""
    return _quote_numbers(text, other_than=_INTEGER)


def may_contain_wide_number(text: str) -> str:
    """Match every JSON object or array containing a wide number, with few false positives."""
    return f"{text} RLIKE r'{_MAYBE_WIDE_NUMBER}'"


def may_contain_unstable_number(text: str) -> str:
    """Match every JSON object or array with a number that parsing as a double would reformat."""
    return rf"{text} RLIKE r'[:,\[]\s*+(?=[\d-])(?!{_ROUND_TRIP_SAFE_NUMBER}){_NUMBER}\s*+[,\]}}]'"


def escape_wide_numbers(text: str) -> str:
    """Escape wide numbers in the JSON as sentinel-prefixed strings."""
    return _quote_numbers(text, other_than=_NARROW_NUMBER, prefix=_SENTINEL_PATTERN)


def escape_unstable_numbers(text: str) -> str:
    """Escape numbers that parsing as a double would reformat, using sentinel-prefixed strings.

    Sentinels already in the input are suffixed with `!`, which cannot start a number.
    """
    escaped = f"replace({text}, r'{_SENTINEL}', r'{_SENTINEL}!')"
    return _quote_numbers(
        escaped, other_than=_ROUND_TRIP_SAFE_NUMBER, prefix=_SENTINEL_PATTERN
    )


def unescape_numbers(text: str) -> str:
    """Undo `escape_unstable_numbers`."""
    unquoted = f"""regexp_replace({text}, r'"{_SENTINEL_PATTERN}({_NUMBER})"', '$1')"""
    return f"replace({unquoted}, r'{_SENTINEL}!', r'{_SENTINEL}')"


def parse_with_end_marker(text: str) -> str:
    """Parse JSON into a variant array of its value and an end marker, or null if it is invalid.

    Spark stops parsing after the first value. The marker forces it to consume the whole input, so
    that `is_single_json_value` can detect trailing content.
    """
    return f"""try_parse_json(concat('[', {text}, r',"{_SENTINEL}"]'))"""


def is_single_json_value(parsed: str) -> str:
    """Check whether a result of `parse_with_end_marker` came from exactly one JSON value."""
    return f"try_variant_get({parsed}, '$[1]', 'string') <=> '{_SENTINEL}'"


def is_truthy(variant: str) -> str:
    """Check that the value is not missing, null, false, the number 0, "", [] or {}."""
    text = f"cast({variant} AS string)"
    return (
        f"coalesce({text} != '' AND "
        f"({text} NOT IN ({_FALSY_TEXTS}) OR schema_of_variant({variant}) = 'STRING'), false)"
    )


def type_name(variant: str) -> str:
    """Get the JSON type of a value: string, number, boolean, array, object or null."""
    return f"""CASE substring_index(coalesce(schema_of_variant({variant}), 'VOID'), '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""


def _normalize_number(number: str) -> str:
    """Canonicalize a number to plain notation, or to 0.<digits>e<power> for extreme magnitudes."""
    integer_part = rf"regexp_extract({number}, r'\d+', 0)"
    raw_digits = rf"regexp_replace({number}, r'[eE].*|[-.]', '')"
    digits = f"trim(BOTH '0' FROM {raw_digits})"
    exponent = rf"coalesce(try_cast(regexp_extract({number}, r'[eE](.*)', 1) AS decimal(38)), 0)"
    power = f"(length({integer_part}) - length(regexp_extract({raw_digits}, '^0*', 0)) + {exponent})"
    return f"""if({digits} = '', '0', if(startswith({number}, '-'), '-', '') || CASE
        WHEN abs({power}) > 40 THEN concat('0.', {digits}, 'e', {power})
        WHEN {power} <= 0 THEN concat('0.', repeat('0', -{power}), {digits})
        WHEN {power} >= length({digits}) THEN rpad({digits}, {power}, '0')
        ELSE overlay({digits}, '.', {power} + 1, 0) END)"""


def normalize_wide_numbers(text: str) -> str:
    """Canonicalize every number in the JSON string, then escape the wide ones."""
    tokens = (
        rf"""regexp_extract_all({text}, r'(?s){_STRING}|{_NUMBER}|[^"\d-]++|.', 0)"""
    )
    normalized = rf"""array_join(transform({tokens},
        token -> if(token RLIKE r'^-?\d', {_normalize_number("token")}, token)), ' ')"""
    return escape_wide_numbers(normalized)


def canonicalize_json(text: str) -> str:
    """Canonicalize a JSON string's whitespace, escapes, key order and number formatting.

    Serializing a variant normalizes all of these except wide numbers. Invalid JSON becomes null.
    """
    parsed = parse_with_end_marker(
        f"if({may_contain_wide_number(text)}, {normalize_wide_numbers(text)}, {text})"
    )
    validated = (
        f"get(filter(array({parsed}), parsed -> {is_single_json_value('parsed')}), 0)"
    )
    return f"to_json(variant_get({validated}, '$[0]'))"
