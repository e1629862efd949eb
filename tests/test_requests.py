"""Tests that request validation matches Python's JSON parser. All request bodies are synthetic."""

import json
import math
import random
import re
from decimal import Decimal

from gangway.operators.requests import (
    PASSENGER_REQUEST,
    find_field_errors,
    parse_requests,
)
from gangway.session import create_local_df
from tests.helpers import collect_rows

VALID_REQUEST_BODY = json.dumps(
    {
        "Pclass": 1,
        "Sex": "male",
        "Age": 31.5,
        "SibSp": 0,
        "Parch": 2,
        "Fare": 7,
        "Embarked": "Aby",
    }
)
JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def refuse(constant):
    raise ValueError(constant)


def parse_value(value, data_type):
    if data_type == "string":
        return value if isinstance(value, str) else None
    if isinstance(value, str) and JSON_NUMBER.fullmatch(value):
        value = Decimal(value)
    if not isinstance(value, Decimal) or not math.isfinite(value):
        return None
    fits_type = data_type == "double" or (
        -(2**31) <= value < 2**31 and value == int(value)
    )
    return float(value) if fits_type else None


def parse_request_body(body):
    """Parse a request body and return its typed values and validation errors."""
    try:
        payload = json.loads(
            body, parse_constant=refuse, parse_float=Decimal, parse_int=Decimal
        )
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return {}, {"body": "not_object"}
    values = {
        name: parse_value(payload.get(name), data_type)
        for name, data_type in PASSENGER_REQUEST.items()
    }
    invalid_fields = [name for name, value in values.items() if value is None]
    errors = {
        name: "missing" if payload.get(name) is None else "wrong_type"
        for name in invalid_fields
    }
    return ({} if errors else values), errors


def assert_parsing_matches_python(spark, bodies):
    requests_df = create_local_df(
        spark, enumerate(bodies), "request_id long, body string"
    ).repartition(4)
    errors = [{} for _ in bodies]
    for row in collect_rows(find_field_errors(requests_df)):
        errors[row["request_id"]][row["field_name"]] = row["fault"]
    parsed_rows = collect_rows(parse_requests(requests_df))
    assert len(parsed_rows) == len(bodies)
    for row in parsed_rows:
        values = {name: row[name.lower()] for name in PASSENGER_REQUEST}
        non_null_values = {
            name: value for name, value in values.items() if value is not None
        }
        assert (non_null_values, errors[row["request_id"]]) == parse_request_body(
            row["body"]
        ), row["body"]
        assert row["is_valid"] is bool(non_null_values)


def test_all_value_types_in_each_field(spark):
    values = """
        0 -0 -0.0 3.0 1.5 1e2 1E-2 01 1. .5 +1 999999999 2147483647 2147483648 -2147483648
        -2147483649 1e999 123456789012345678901234567890 0.12345678901234567890123 NaN Infinity
        null true [] [1] {} {"a":1} "" "1" "3.0" "1e2" "01" "x" "true" "null" "[1]" 'a'
        "\\u00c5" "a\\"b" "\\n" "\\x" "$1" "{" "\\ud83d\\udea2" "1\\n" "NaN"
        1.00000000000000001 "1.00000000000000001" 2147483647.0000001 1e-400 0e-400 0.0e999 120e-1
        125e-1 0.05e2 0.055e2 2.99999999999999999999 3.000000000000000000000000000000000000000000
    """.split()
    bodies = [
        re.sub(
            rf'(?<="{name}": )[^,}}]+', lambda _, value=value: value, VALID_REQUEST_BODY
        )
        for name in PASSENGER_REQUEST
        for value in values
    ]
    assert_parsing_matches_python(spark, bodies)


def test_malformed_and_edge_case_bodies(spark):
    fields_json = VALID_REQUEST_BODY[1:-1]
    bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        "[]",
        f"[{VALID_REQUEST_BODY}]",
        f"\n {VALID_REQUEST_BODY}\t",
    ]
    bodies += [
        VALID_REQUEST_BODY + suffix
        for suffix in (
            "x",
            "]",
            ",",
            "}",
            VALID_REQUEST_BODY,
            "," + VALID_REQUEST_BODY,
            ",{}]",
            "\0",
        )
    ]
    bodies += [
        VALID_REQUEST_BODY + ",{}]}",
        VALID_REQUEST_BODY + '],"values":[' + VALID_REQUEST_BODY,
        f'{{"Sex": "open\n, {fields_json}}}',
    ]
    bodies += [
        f'{{"Age": "old", {fields_json}}}',
        f'{{{fields_json}, "Age": 4}}',
        f'{{{fields_json}, "Age": null}}',
        f'{{{fields_json}, "Sex": 1}}',
        f'{{"Sex": 1, {fields_json}, "Sex": "1"}}',
        f'{{{fields_json}, "Other": {{"Age": 1, "Age": [{{}}]}}}}',
        f'{{{fields_json}, "Note": "{"long " * 200_000}"}}',
        VALID_REQUEST_BODY.replace("Aby", "A" * 1_000_000),
        VALID_REQUEST_BODY.replace("Sex", "\\u0053ex"),
        VALID_REQUEST_BODY.lower(),
    ]
    assert_parsing_matches_python(spark, bodies)


def test_unknown_fields_are_ignored_regardless_of_size(spark):
    long_name = "n" * 60_000
    extra_fields = [
        f'"Deep": {"[" * 1200}{"]" * 1200}',
        f'"Digits": {"7" * 1200}',
        f'"{long_name}": 1',
        f'"Inner": {{"\\"{long_name}\\u00c5" : "{long_name}"}}',
        f'"{long_name}\\x": 1',
    ]
    prefixes = (
        VALID_REQUEST_BODY[:-1],
        VALID_REQUEST_BODY[:-1].replace("male", "1"),
        VALID_REQUEST_BODY[:-1].replace("Aby", long_name),
    )
    bodies = [f"{prefix}, {field}}}" for prefix in prefixes for field in extra_fields]
    assert sum(not parse_request_body(body)[1] for body in bodies) == 12
    assert_parsing_matches_python(spark, bodies)


def test_fuzzed_bodies(spark):
    rng, bodies = random.Random(11), []
    for _ in range(6000):
        body = VALID_REQUEST_BODY
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(body) + 1)
            char = rng.choice(["", *'{}[]",: \n\t\\-.e019x'])
            body = body[:pos] + char + body[pos + rng.randint(0, 1) :]
        bodies.append(body)
    assert sum(not parse_request_body(body)[1] for body in bodies) > 300
    assert_parsing_matches_python(spark, bodies)


def test_custom_request_schema(spark):
    bodies = [
        '{"Unit Price": 2, "Tag": ""}',
        '{"Tag": "x", "Unit Price": "2.5"}',
        '{"Tag": "x"}',
    ]
    requests_df = create_local_df(spark, zip(bodies), "body string")
    parsed_df = parse_requests(
        requests_df, {"Unit Price": "double", "Tag": "string"}
    ).drop("body")
    assert parsed_df.collect() == [
        (True, 2.0, ""),
        (True, 2.5, "x"),
        (False, None, None),
    ]
