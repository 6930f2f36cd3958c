"""Tests for the value parsing functions. Malformed inputs are synthetic."""

import json
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, split, unix_millis

from tests.inputs import evaluate_expression
from tillhouse import schemas
from tillhouse.functions import numbers, record_text, tagged, times
from tillhouse.functions.json_text import parse_json_strict
from tillhouse.sources.catalog import build_cast_exprs

NON_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1d",
    "12,50",
    "$12.50",
    "12.5.0",
    "-",
    ".5",
    "5.",
    "0x1F",
    "1\n",
    "٣",
]


def assert_evaluates_to(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def test_doubles_are_unrounded_and_finite(spark):
    cases = {"12": 12.0, " -3.505 ": -3.505, "1.0E7": 1e7, "+007": 7.0, "1E400": None}
    assert_evaluates_to(
        spark, numbers.to_double, {**cases, **dict.fromkeys(NON_NUMERIC_STRINGS)}
    )


def test_to_decimal_rounds_half_away_from_zero_and_allows_sixteen_integer_digits(spark):
    cases = {
        "1.005": Decimal("1.01"),
        "-2.675": Decimal("-2.68"),
        "0.00499999999999999999999999999999999999999999": Decimal(0),
        "1E-99999999": Decimal(0),
        "0E50": Decimal(0),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        "1E16": None,
        "1E99999999": None,
    }
    assert_evaluates_to(
        spark, numbers.to_decimal, {**cases, **dict.fromkeys(NON_NUMERIC_STRINGS)}
    )


def test_to_count_accepts_only_integer_values(spark):
    valid_cases = {
        "3": 3,
        "3.0": 3,
        " 0.3E1": 3,
        "-100.00": -100,
        "0.0": 0,
        "1200E-2": 12,
        "9999999999999999": 10**16 - 1,
    }
    invalid_inputs = [
        "2.5",
        "0.1",
        "9.99",
        "3." + "0" * 50 + "1",
        "1E16",
        "1E-9",
        *NON_NUMERIC_STRINGS,
    ]
    assert_evaluates_to(
        spark, numbers.to_count, {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_sums_of_numeric_strings_are_exact(spark):
    cases = {
        "0.1;0.2": 0.3,
        "0.1;junk;-0.1": 0.0,
        "junk": None,
        "1E30;1E30": 2e30,
        None: None,
    }
    cases |= {
        "1e17;5;-1e17": 5.0,
        "1E-25": 1e-25,
        "1E300; 1E-300 ;-1E300": 1e-300,
        "1;1E-99999999": 1.0,
    }
    assert_evaluates_to(spark, lambda text: numbers.exact_sum(split(text, ";")), cases)


def test_lake_table_numeric_casts_match_column_functions(spark):
    texts = [
        "3",
        "3.0",
        "2.5",
        " 1.005 ",
        "1.0E7",
        "1E400",
        "1E-99999999",
        "1E99999999",
        *NON_NUMERIC_STRINGS,
    ]
    schema = schemas.struct(
        money=schemas.MONEY, count=schemas.COUNT, quantity=schemas.QUANTITY
    )
    text = col("text")
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    sql_df = df.withColumns(
        dict.fromkeys(schema.names, text.cast("variant"))
    ).selectExpr(*build_cast_exprs(schema))
    function_df = df.select(
        numbers.to_decimal(text), numbers.to_count(text), numbers.to_double(text)
    )
    assert list(map(tuple, sql_df.collect())) == list(map(tuple, function_df.collect()))


def test_parse_timestamp_accepts_iso_format_and_defaults_to_utc(spark):
    same_instant = [
        "2024-11-20T10:15:30Z",
        "2024-11-20 10:15:30",
        "2024-11-20T05:15:30-05:00",
    ]
    invalid_inputs = [
        "10:15:30",
        "2024",
        "2024-11",
        "2024-02-30",
        "2024-11-20T10:15",
        "2024-11-20 ",
        "1732097730000",
        "",
        None,
    ]
    cases = {
        **dict.fromkeys(same_instant, 1732097730000),
        "2024-11-20T10:15:30.9999999999": 1732097730999,
        "2024-11-20": 1732060800000,
        "1969-12-31T23:59:59.9995": -1,
        **dict.fromkeys(invalid_inputs),
    }
    assert_evaluates_to(
        spark, lambda text: unix_millis(times.parse_timestamp(text)), cases
    )


def test_extra_timestamp_formats_are_parsed_as_utc(spark):
    cases = {
        "20/11/2024 10:15": 1732097700000,
        "2024-11-20": 1732060800000,
        "30/02/2024 10:15": None,
        "junk": None,
    }
    assert_evaluates_to(
        spark,
        lambda text: unix_millis(times.parse_timestamp(text, ["dd/MM/yyyy HH:mm"])),
        cases,
    )


def test_parse_json_strict_rejects_invalid_input(spark):
    invalid_inputs = [
        '{"a":"x"} y',
        '{"a":"x"}}',
        '{"a":"x"},{"a":"y"}',
        '{"a":"x"',
        '{"b":tru,"a":"x"}',
    ]
    invalid_inputs += ["{'a':'x'}", "[]", ""]
    cases = {
        ' {"a": "x"}\n': {"a": "x"},
        "{}": {"a": None},
        **dict.fromkeys(invalid_inputs),
    }
    assert_evaluates_to(
        spark, lambda text: parse_json_strict(text, "struct<a:string>"), cases
    )


def test_parse_record_accepts_key_value_pairs_and_json(spark):
    valid_cases = {
        "{method=card, amount=12.5}": ("card", "12.5"),
        " {amount= 5 } ": (None, " 5 "),
        "{method=a=b,amount=5}": ("a=b", "5"),
        "{amount=1, amount=2, AMOUNT=3, my_amount=4}": (None, "2"),
        "{amount=1, amount=null, method=null }": ("null ", None),
        "{note=x amount=9}": (None, None),
        "{}": (None, None),
        '{"method": "a=b, d\'oro", "amount": 1.005000000000000000001}': (
            "a=b, d'oro",
            "1.005000000000000000001",
        ),
        "{'method': 'n 5', 'amount': 1, 'amount': -2E3, 'more': {'amount': 3}}": (
            "n 5",
            "-2E3",
        ),
    }
    invalid_inputs = [
        "{method=, amount=5}",
        "{method=a, b}",
        "{method=O'Pay}",
        "{a={b=1}}",
        "[{amount=5}]",
        "{1: 2}",
    ]
    invalid_inputs += [
        '{"amount": NaN}',
        '{"amount": 007}',
        "{amount=5",
        "junk",
        "",
        None,
    ]
    cases = {
        text: {"method": method, "amount": amount}
        for text, (method, amount) in valid_cases.items()
    }
    assert_evaluates_to(
        spark,
        lambda text: record_text.parse_record(text, ["method", "amount"]),
        {**cases, **dict.fromkeys(invalid_inputs)},
    )


def test_parse_record_list_preserves_positions_of_non_record_elements(spark):
    cases = {
        "[{id=a}, null,{id=null}, {x=null, id=b}]": ["a", None, None, "b"],
        '[{"id": "{a}"}, 5, null, [1], "{\\"id\\":\\"b\\"}"]': [
            "{a}",
            None,
            None,
            None,
            None,
        ],
        "[]": [],
        **dict.fromkeys(
            [
                "{id=a}",
                '{"id": "a"}',
                "[{id=a}, {id=}]",
                "[{id=a}",
                '[{id=a}, {"id": "b"}]',
                "",
                None,
            ]
        ),
    }
    assert_evaluates_to(
        spark, lambda text: record_text.parse_record_list(text, ["id"])["id"], cases
    )


def test_very_long_record_lists_are_parsed_without_truncation(spark):
    size = 50_000
    cases = {
        "[" + ", ".join(["{id=a, price=1}"] * size) + "]": size,
        json.dumps(
            [{"id": '"\\' * size, "price": 1}] + [{"id": "a", "price": 1}] * size
        ): size
        + 1,
        json.dumps([{"id": "a"}] * size): size,
    }
    assert_evaluates_to(
        spark, lambda text: F.size(record_text.parse_record_list(text, ["id"])), cases
    )


def test_to_plain_json_strips_type_tags_and_preserves_tag_like_strings(spark):
    nested_tagged, nested_plain = {"N": "1"}, "1"
    for _ in range(100):
        nested_tagged = {"M": {"L": {"L": [nested_tagged]}}}
        nested_plain = f'{{"L":[{nested_plain}]}}'
    cases = [
        ({"N": "123456789012345678901234567890.5"}, "123456789012345678901234567890.5"),
        (
            {"L": [{"N": "7.90"}, {"N": "junk"}, {"N": "-0.5"}, {"N": "+01E3"}]},
            '[7.90,"junk",-0.5,1E3]',
        ),
        (
            {"M": {"S": {"S": '{"S":"x"}]}'}, "NULL": {"NULL": True}}},
            r'{"S":"{\"S\":\"x\"}]}","NULL":null}',
        ),
        (
            {"L": [{"NS": ["1", "x", "2"]}, {"SS": ["1", "2"]}, {"BS": []}, {"M": {}}]},
            '[[1,"x",2],["1","2"],[],{}]',
        ),
        ({"L": [{"S": "ñ😀"}, {"BOOL": False}, {"B": "AAH/"}]}, '["ñ😀",false,"AAH/"]'),
        ({"S": "[ñ😀]\n"}, '"[ñ😀]\\n"'),
        ({"NULL": True}, "null"),
        ({"L": [{"S": "a"}, {"NEW": {}}]}, '{"L":[{"S":"a"},{"NEW":{}}]}'),
        (nested_tagged, nested_plain),
    ]
    expected = {json.dumps({"name": value}): plain_json for value, plain_json in cases}
    assert_evaluates_to(
        spark,
        lambda text: tagged.to_plain_json(
            from_json(text, tagged.DOCUMENT_SCHEMA)["name"]
        ),
        expected,
    )
