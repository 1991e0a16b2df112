"""Tests for JSON field extraction and type casting. The malformed inputs are synthetic."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from funnelhouse.crm import deal_fields
from funnelhouse.functions.casts import (
    parse_amount,
    parse_boolean,
    parse_integer,
    parse_timestamp,
)
from funnelhouse.functions.fields import (
    elements,
    first_truthy,
    may_contain_word,
    read_fields,
    text,
)
from funnelhouse.functions.json_text import canonicalize_json
from funnelhouse.functions.measures import seconds_between
from tests.building import parse_utc, create_dataframe
from tests.comparing import collect_rows
from tests.row_by_row import amount_of

TIMESTAMP_CASES = {
    "2024-03-01T10:00:00Z": parse_utc("2024-03-01 10:00"),
    "2024-03-01 10:00:00": parse_utc("2024-03-01 10:00"),
    "2024-03-01T10:00:00-03:00": parse_utc("2024-03-01 13:00"),
    "2024-03-01T10:00+0530": parse_utc("2024-03-01 04:30"),
    "2024-03-01T10:00:00,5+01": parse_utc("2024-03-01 09:00:00.5"),
    "2024-03-01T10:00:00.9999999Z": parse_utc("2024-03-01 10:00:00.999999"),
    "20240301T100000+0100": parse_utc("2024-03-01 09:00"),
    "2024-03-01": parse_utc("2024-03-01"),
    "0001-01-01T00:00:00Z": parse_utc("0001-01-01"),
    **dict.fromkeys(
        ["", "2024", "2024-3-1", "10:00:00", "now", "31/02/2025", "1700000000"]
    ),
    **dict.fromkeys(
        ["2025-02-30T00:00:00Z", "2024-03-01T25:00:00", "2024-03-01 10:00:00 CET"]
    ),
}
AMOUNT_CASES = {
    "12.5": Decimal("12.5"),
    "-1.25e3": Decimal("-1250"),
    ".5": Decimal("0.5"),
    "0.0000005": Decimal("0.000001"),
    "-0.0000005": Decimal("-0.000001"),
    "1e31": Decimal("1e31"),
    **dict.fromkeys(
        ["", "1,50", "$ 5", "NaN", "Infinity", "5d", "1e32", "1e999999999", "١٢"]
    ),
    **dict.fromkeys(
        ["0e40", "-0.0E99999999999", "1e-10000", "1e-999999999"], Decimal(0)
    ),
    "1" + "0" * 10_000 + "e-10000": Decimal(1),
}
BOOLEAN_CASES = {
    **dict.fromkeys(["true", "T", "tRu", " Yes ", "y", "on", "1", "\ttrue\n"], True),
    **dict.fromkeys(["false", " f ", "NO", "n", "of", "off", "0"], False),
    **dict.fromkeys(["", " ", "o", "2", "truth", "t f"]),
}
INTEGER_CASES = {
    "7": 7,
    "-2147483648": -(2**31),
    " 3": 3,
    **dict.fromkeys(["", "1.5", "2147483648"]),
}


@pytest.mark.parametrize(
    "convert, cases",
    [
        (parse_timestamp, TIMESTAMP_CASES),
        (parse_amount, AMOUNT_CASES),
        (parse_boolean, BOOLEAN_CASES),
        (parse_integer, INTEGER_CASES),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conversions(spark, set_conf, convert, cases, ansi):
    set_conf({"spark.sql.ansi.enabled": ansi})
    input_df = create_dataframe(
        spark, "given string", [(raw_value,) for raw_value in cases]
    )
    rows = collect_rows(input_df.withColumn("value", convert("given")))
    assert {row["given"]: row["value"] for row in rows} == cases


def read(spark, field, payloads):
    input_df = create_dataframe(
        spark, "payload string", [(payload,) for payload in payloads]
    )
    return {
        row["payload"]: row["value"]
        for row in collect_rows(read_fields(input_df, value=field))
    }


def test_text_returns_first_non_null_field(spark):
    cases = {
        '{"a": "x", "b": {"id": "y"}}': "x",
        '{"a": "", "b": {"id": "y"}}': "",
        '{"a": false, "b": {"id": "y"}}': "false",
        '{"a": null, "b": {"id": 7}}': "7",
        '{"a": "null"}': "null",
        '{"a": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"a": "first", "a": "last"}': "last",
        '{"a": "first", "a": null, "b": {"id": 1, "id": 2}}': "2",
        '{"\\u0061": "\\u00e9"}': "é",
        **dict.fromkeys(
            ['{"A": 1}', '{"b": "y"}', '{"b": [{"id": 1}]}', '{"b.id": 1}']
        ),
        **dict.fromkeys(
            ['[{"a": 1}]', "", "7", "{'a': 1}", '{"a": NaN}', '{"a": 1, "b": {"id":']
        ),
        **dict.fromkeys(
            ['{"a": 1} and more', '{"a": 1}{"a": 2}', '{"a": 1}}', '""', "null"]
        ),
    }
    assert read(spark, text("a", "b.id"), cases) == cases


def test_first_truthy_skips_falsy_values_except_last(spark):
    falsy = ["null", "false", "0", "0.0", "-0.0", "0e3", '""', "[]", "{ }"]
    cases = {f'{{"a": {value}, "b": "next"}}': "next" for value in falsy}
    cases |= {
        f'{{"a": "{value}", "b": "next"}}': value for value in ("0", "false", "[]", " ")
    }
    cases |= {'{"a": 0, "b": 0}': "0", '{"a": 0, "b": ""}': "", '{"a": ""}': None}
    assert read(spark, first_truthy("a", "b"), cases) == cases


@pytest.mark.parametrize(
    "field, form, wrap",
    [
        (text("a"), '{{"a": {}}}', str),
        (text("b", "a.id"), '{{"a": {{"id": {}}}}}', str),
        (first_truthy("b", "a"), '{{"b": 0.0, "a": {}}}', str),
        (elements("a"), '{{"a": ["x", {}]}}', lambda number: ["x", number]),
    ],
    ids=["flat", "nested", "truthy", "element"],
)
def test_numeric_literals_are_preserved_verbatim(spark, field, form, wrap):
    numbers = [
        "7",
        "7.0",
        "1e3",
        "12345678.50",
        "1700000000.50",
        "-0",
        "0.00010",
        "1E400",
    ]
    cases = {form.format(number): wrap(number) for number in numbers}
    assert read(spark, field, cases) == cases


def test_elements_returns_null_for_non_arrays(spark):
    cases = {'{"a": ["x", 7, null]}': ["x", "7", None], '{"a": []}': []}
    cases |= dict.fromkeys(
        ['{"a": "x"}', '{"a": "[1]"}', '{"a": {}}', '{"a": null}', "{}"]
    )
    assert read(spark, elements("a"), cases) == cases


def test_amounts_preserve_decimal_precision(spark):
    rng = Random(5)
    numbers = [
        "98765432109.876543",
        f"{10**16}.000001",
        "0.12345649999999999999999",
        "1e400",
    ]
    for _ in range(3_000):
        integer_part, fractional_part = (
            rng.randrange(10 ** rng.randrange(1, 20)) for _ in range(2)
        )
        sign = rng.choice(["", "-"])
        exponent = rng.choice(["", "", "e-3"])
        numbers.append(f"{sign}{integer_part}.{fractional_part}{exponent}")
    cases = {
        f'{{"name": "1.50 \\" 2.5", "amount": {n}}}': amount_of(n) for n in numbers
    }
    assert read(spark, deal_fields.AMOUNT, cases) == cases


def test_word_prefilter_matches_literal_and_escaped_forms(spark):
    matching = ['{"a": "won"}', '{"a": "w\\u006fn"}']
    non_matching = ['{"a": "wonder"}', '{"a": "Won"}']
    payloads_df = create_dataframe(
        spark, "payload string", [(payload,) for payload in matching + non_matching]
    )
    assert [
        row.payload for row in payloads_df.where(may_contain_word("won")).collect()
    ] == matching


def test_filters_do_not_duplicate_payload_parsing(spark, data_root):
    raw_df = spark.read.parquet(
        str(data_root / "sf0.001" / "raw_deals.parquet")
    ).select("payload")
    filtered_df = read_fields(raw_df, a=text("a"), b=text("b")).where(
        "a = 'x' AND b != a"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_canonical_json_compares_by_value(spark):
    long_number = "1" * 50
    equal_pairs = [
        ('{"a": 1, "b": "\\u00e9"}', '{ "b":"é","a":1.00 }'),
        (
            "[1e3, 1e20, 25e-1, 0e9, 1e-7]",
            "[1000, 100000000000000000000, 2.50, -0.0, 0.0000001]",
        ),
        (f"[{long_number}0, 1e400]", f"[{long_number}e1, 10.0E+399]"),
        ('{"a": 1, "a": 2}', '{"a": 2}'),
    ]
    unequal_pairs = [
        ("[1, 2]", "[2, 1]"),
        ("[1]", '["1"]'),
        ("[1]", "[true]"),
        ('["1e3", 1e3]', '["1000", 1e3]'),
        ('{"a": null}', "{}"),
        (f"[{long_number}1]", f"[{long_number}2]"),
        ("[1] trailing", "[1]"),
        ("[01e1]", "[10]"),
    ]
    pairs_df = create_dataframe(
        spark, "a string, b string", equal_pairs + unequal_pairs
    )
    equal_df = pairs_df.where(
        F.expr(f"{canonicalize_json('a')} <=> {canonicalize_json('b')}")
    )
    assert sorted(tuple(row) for row in equal_df.collect()) == sorted(equal_pairs)


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    start = parse_utc("2024-01-01 00:00:00.9")
    end = parse_utc("2024-01-01 00:00:02.1")
    timestamps_df = create_dataframe(spark, "a timestamp, b timestamp", [(start, end)])
    forward, backward = timestamps_df.select(
        seconds_between("a", "b"), seconds_between("b", "a")
    ).first()
    assert (forward, backward) == (1, -2)
