"""Validate and decode push messages, using the same rules for archives and the live stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions import documents as doc
from rainshed.functions.columns import (
    add_columns_without_inlining,
    first_failed_check,
    is_true,
    let,
)

SUBSCRIBED_TYPE = "model"
# JSON values treated as an empty envelope, as serialized by Spark.
_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def is_subscribed(message_type: str = SUBSCRIBED_TYPE) -> Column:
    """Check whether a message's type attribute equals ``message_type``. The result is never null."""
    return F.col("attributes.type").eqNullSafe(message_type)


def _decode_base64(encoded: Column) -> Column:
    """Decode padded standard base64 to UTF-8 text, returning null for invalid input."""
    is_base64 = (F.octet_length(encoded) % 4 == 0) & encoded.rlike(
        r"^[A-Za-z0-9+/]*={0,2}\z"
    )
    return F.when(is_base64, F.try_validate_utf8(F.unbase64(encoded).cast("string")))


def decode(messages: DataFrame) -> DataFrame:
    """Add ``reason`` ('ok' or the first failed check) and, for valid messages, payload, payload_kind and msg."""
    envelope, data, encoded, decoded_text, content = map(
        F.col, ("envelope", "data", "encoded", "plain", "content")
    )
    unparsed_text = F.when(envelope.isNull(), F.col("body")).otherwise(decoded_text)
    checks = {
        doc.OVERSIZED: ~is_true(let(unparsed_text, doc.exceeds_limits)),
        "unparseable": envelope.isNotNull(),
        "empty": ~F.to_json(envelope).isin(*_EMPTY_VALUES),
        "format": doc.member(envelope, "message").isNotNull(),
        "no_data": encoded.isNotNull(),
        "payload": content.isNotNull(),
    }
    decoded = add_columns_without_inlining(
        messages,
        envelope=doc.parse_strict(F.col("body")),
        data=doc.member(envelope, "message", "data"),
        encoded=doc.as_string(data),
        plain=_decode_base64(encoded),
        content=F.when(doc.is_object(data), data).otherwise(
            doc.parse_strict(decoded_text)
        ),
    )
    raw_payload = doc.verbatim_text(
        doc.member(doc.parse_verbatim(F.col("body")), "message", "data")
    )
    return decoded.select(
        *messages.columns,
        F.when(content.isNotNull(), "ok")
        .otherwise(first_failed_check(checks))
        .alias("reason"),
        F.when(
            content.isNotNull(),
            F.coalesce(decoded_text, raw_payload, F.to_json(content)),
        ).alias("payload"),
        doc.kind_of(content).alias("payload_kind"),
        doc.as_string(doc.member(content, "msg")).alias("msg"),
    )
