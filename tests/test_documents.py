"""Test JSON parsing against Python's json module. The malformed inputs are synthetic test data."""

import json

from pyspark.sql import functions as F

from rainshed.functions import documents as doc
from rainshed.functions.columns import add_columns_without_inlining

JSON_TEXTS = [
    *(
        "{}",
        " [ ] ",
        "null",
        "true",
        '"5"',
        "5",
        "5.0",
        "-0",
        "1e2",
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        '{"a": 1, "a": 2}',
        '["x", ""]',
        '["x", null]',
        '["x", 1]',
        '"\\u00e9\\n"',
        '{"a": {"b": [1, 2.5]}}\r\n',
    ),
    *(
        "",
        " ",
        "NaN",
        "[Infinity]",
        "[1,]",
        "{'a': 1}",
        "{a: 1}",
        "01",
        "+1",
        ".5",
        "1.",
        "True",
        '"a\tb"',
        '"\\x"',
    ),
    *(
        "{} x",
        "{}{}",
        "1 2",
        "1,2",
        "1]",
        "1] x",
        "[1",
        "{} // note",
        "/* note */ {}",
        "\N{BOM}{}",
        "{}\x00",
    ),
]
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def refuse(constant):
    raise ValueError(constant)


def parse_json_reference(text):
    try:
        value = json.loads(text, parse_constant=refuse)
    except ValueError:
        return (None,) * 6
    json_type = JSON_TYPE_NAMES.get(type(value), "number")
    return (
        json_type,
        value if json_type == "string" else None,
        float(value) if json_type == "number" else None,
        value if type(value) is int and value < 2**63 else None,
        str(value) if type(value) is int else None,
        (
            value
            if json_type == "array"
            and all(isinstance(element, str) for element in value)
            else None
        ),
    )


def test_parsed_values_match_python_json_parser(inputs_of):
    posts_df = inputs_of(event_posts=[{"body": text} for text in JSON_TEXTS]).read(
        "event_posts"
    )
    extractors = (
        doc.kind_of,
        doc.as_string,
        doc.as_number,
        doc.as_integer,
        doc.as_integer_text,
        doc.as_strings,
    )
    parsed_df = add_columns_without_inlining(
        posts_df, value=doc.parse_strict(F.col("body"))
    )
    result_df = parsed_df.select(
        "body", *(extractor(F.col("value")) for extractor in extractors)
    )
    assert {row[0]: tuple(row[1:]) for row in result_df.collect()} == {
        text: parse_json_reference(text) for text in JSON_TEXTS
    }


def test_member_lookup_is_exact_and_uses_last_duplicate_key(inputs_of):
    posts_df = inputs_of(
        event_posts=[{"body": '{"A": 0, "a": 1, "a": 2, "x:y": {"z": null}}'}]
    ).read("event_posts")
    value = doc.parse_strict(F.col("body"))
    duplicate = doc.member(value, "a")
    explicit_null = doc.member(value, "x:y", "z")
    missing = doc.member(value, "z")
    result_df = posts_df.select(
        doc.as_integer(duplicate), doc.kind_of(explicit_null), doc.kind_of(missing)
    )
    assert tuple(result_df.first()) == (2, "null", None)
