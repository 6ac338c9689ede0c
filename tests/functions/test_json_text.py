import pytest
from pyspark.sql import functions as F

from shoplake.functions.json_text import (
    json_type,
    members,
    parse_json_object,
    quote_numbers,
)
from tests.support import evaluate


def test_parse_json_object_requires_single_valid_object(spark):
    # Synthetic malformed messages.
    invalid_inputs = [
        None,
        "",
        "null",
        "42",
        '"a"',
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": "x", "b": ',
    ]
    invalid_inputs += [
        '{"a": 1}}',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]}',
        '{"a": 1,}',
    ]
    invalid_inputs += ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"b": "\\x"}']
    schema = "struct<a bigint, b string>"
    parsed = evaluate(
        spark, lambda text: parse_json_object(text, schema), invalid_inputs
    )
    assert parsed == [None] * len(invalid_inputs)


@pytest.mark.parametrize(
    "shape", ["struct<a bigint>", "map<string,string>", "map<string,variant>"]
)
def test_parse_json_object_rejects_json_injection(spark, shape):
    # Synthetic payloads that try to break out of the parser's JSON wrapper.
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        '],"closed":true}x',
        ',{"a": 2}]}',
        ',{"a": [1',
    ]
    payloads = [
        *('{"a": 1}' + suffix for suffix in suffixes),
        '1],"values":[{"a": 1}',
        '{"a": [1',
    ]
    parsed = evaluate(
        spark,
        lambda text: parse_json_object(text, shape).isNotNull(),
        ["{}", *payloads],
    )
    assert parsed == [True] + [False] * len(payloads)


def test_type_mismatch_nulls_only_affected_field(spark):
    cases = {
        "{}": (None, None, None),
        ' {"x": 2, "n": 3, "other": [{}]} ': (3, 2.0, None),
        '{"n": "3", "x": "NaN", "s": "caf\\u00e9"}': (None, None, "café"),
        '{"n": 2.0, "x": true, "s": 7}': (None, None, "7"),
        '{"n": 9223372036854775808, "x": 1e2, "s": {"k": [1]}}': (
            None,
            100.0,
            '{"k":[1]}',
        ),
        '{"n": {"s": "inner"}, "x": [1], "s": "outer"}': (None, None, "outer"),
    }
    schema = "struct<n bigint, x double, s string>"
    assert evaluate(spark, lambda text: parse_json_object(text, schema), cases) == list(
        cases.values()
    )


def test_members_preserves_types_and_deduplicates_keys(spark):
    def get_member_types(text):
        entries = members(parse_json_object(text, "map<string, variant>"))
        return F.transform(
            entries, lambda e: F.concat_ws(":", e["key"], json_type(e["value"]))
        )

    text = '{"a": 1, "b": "[1]", "c": null, "d": [], "e": {}, "f": 1e3, "a": false}'
    assert evaluate(spark, get_member_types, [text]) == [
        ["b:string", "c:null", "d:array", "e:object", "f:number", "a:boolean"]
    ]


def test_quote_numbers_preserves_strings(spark):
    text = '{"a1": -1.50, "b": "say \\"2\\"", "c": [1E3, true]}'
    quoted = '{"a1": "-1.50", "b": "say \\"2\\"", "c": ["1E3", true]}'
    assert evaluate(spark, quote_numbers, [text]) == [quoted]
