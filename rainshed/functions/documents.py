"""Strict, typed access to JSON text through Spark's VARIANT type.

Spark's built-in casts are lenient: they coerce "5" to a number and 5 to a string. Validation needs
the original type, so each ``as_*`` function returns null unless the value has that JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainshed.functions.columns import first_matching_name, let

# Spark's JSON parser limits: string, member name and number length in characters, and nesting depth.
MAX_STRING = 20_000_000
MAX_NAME = 50_000
MAX_NUMBER = 1_000
MAX_DEPTH = 1_000
# Rejection reason for input that exceeds these limits.
OVERSIZED = "oversized"
# Placeholders in a verbatim value for a backslash, an escaped quote and the start of a number.
_BACKSLASH = r"\u0001"
_QUOTE = r"\u0002"
_NUMBER = r"\u0003"


def build_object_schema(*names: str) -> str:
    """Build a struct schema that extracts the named JSON members in one pass. Non-objects are read as null."""
    return f"struct<{', '.join(f'{name}: variant' for name in names)}>"


def parse_strict(text: Column, schema: str = "variant") -> Column:
    """Parse exactly one JSON value as ``schema``, returning null for any other input.

    Spark stops parsing after the first value and so accepts trailing garbage. To detect it, the text is
    parsed as the first element of an array whose second element must match a sentinel, the text's hash.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            F.try_variant_get(pair, "$[0]", schema),
        )

    return let(F.try_parse_json(wrapped), unwrap)


def exceeds_limits(text: Column) -> Column:
    """Check whether text that failed to parse exceeds the parser's limits, and so may still be valid JSON."""
    without_strings = F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"?', "")
    brackets = F.split(F.regexp_replace(without_strings, r"[^\[\]{}]+", ""), "")
    # Start at depth 1 to account for the wrapper array added by ``parse_strict``.
    depth = F.aggregate(
        brackets,
        F.lit(1),
        lambda acc, x: acc
        + F.when(acc > MAX_DEPTH, 0).when(x.isin("[", "{"), 1).otherwise(-1),
    )
    has_long_name = text.rlike(rf'(?<!\\)"(?:[^"\\]|\\.){{{MAX_NAME + 1},}}+"\s*:')
    has_long_number = without_strings.rlike(
        rf"(?<![-+.0-9eE])[-+.0-9eE]{{{MAX_NUMBER + 1}}}"
    )
    size = F.octet_length(text)
    return (size > MAX_NUMBER) & (
        (size > MAX_STRING) | has_long_name | has_long_number | (depth > MAX_DEPTH)
    )


def parse_verbatim(text: Column, schema: str = "variant") -> Column:
    """Parse valid JSON so that ``verbatim_text`` can serialize any part of it as originally written.

    VARIANT would convert 1.0 to 1, round long numbers and lose unpaired surrogates. To prevent this,
    numbers are encoded as strings and escape sequences as plain characters.
    """
    escapes = {
        "\\\\": "\1",
        '\\"': "\2",
        "\\": _BACKSLASH,
        "\1": _BACKSLASH * 2,
        "\2": _QUOTE,
    }
    for original, placeholder in escapes.items():
        text = F.replace(text, F.lit(original), F.lit(placeholder))
    number_pattern = r'\G((?:"[^"]*+"|[^"0-9-]++)*+)([-0-9][-+.0-9eE]*+)'
    return F.try_parse_json(
        F.regexp_replace(text, number_pattern, rf'$1"\{_NUMBER}$2"')
    ).try_cast(schema)


def verbatim_text(value: Column) -> Column:
    """Serialize part of a ``parse_verbatim`` value back to JSON. Only whitespace and member order may change."""
    text = F.regexp_replace(F.to_json(value), rf'"\{_NUMBER}([^"]*)"', "$1")
    return F.replace(
        F.replace(text, F.lit(_QUOTE), F.lit('\\"')), F.lit(_BACKSLASH), F.lit("\\")
    )


def member(value: Column, *names: str) -> Column:
    """Extract a nested member, returning SQL null if it is absent and JSON null if it is explicitly null."""
    return F.try_variant_get(
        value, "$" + "".join(f'["{name}"]' for name in names), "variant"
    )


def is_missing_or_null(value: Column) -> Column:
    """Check whether a member is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object, without copying its members."""
    return value.try_cast(build_object_schema("no_member")).isNotNull()


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map of its members."""
    return value.try_cast("map<string, variant>")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Extract a JSON string, relying on strings being the only JSON type that casts to binary."""
    return value.try_cast("binary").cast("string")


def as_strings(value: Column) -> Column:
    """Extract a JSON array whose elements are all strings."""
    strings = value.try_cast("array<binary>").cast("array<string>")
    return let(
        strings, lambda elements: F.when(F.forall(elements, F.isnotnull), elements)
    )


def as_number(value: Column) -> Column:
    """Cast a JSON number to a double."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_integer(value: Column) -> Column:
    """Cast a JSON number to a bigint if it has no fraction or exponent and fits in 64 bits."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_integer_text(value: Column) -> Column:
    """Return a JSON integer as a string, even if it overflows 64 bits."""
    overflows_bigint = value.try_cast("bigint").isNull() & F.to_json(value).rlike(
        "^-?[0-9]+$"
    )
    return F.coalesce(
        as_integer(value).cast("string"), F.when(overflows_bigint, F.to_json(value))
    )


def kind_of(value: Column) -> Column:
    """Return the JSON type: object, array, string, null, boolean or number."""
    return first_matching_name(
        {
            "object": is_object(value),
            "array": as_array(value).isNotNull(),
            "string": as_string(value).isNotNull(),
            "null": F.is_variant_null(value),
            "boolean": F.schema_of_variant(value) == "BOOLEAN",
            "number": value.isNotNull(),
        }
    )
