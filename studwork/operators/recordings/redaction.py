"""Redact secrets from recorded events."""

import json
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from studwork.functions.json_text import (
    Reader,
    as_object,
    as_text,
    transform_string_values,
)
from studwork.functions.masking import PASSWORD_MASK, mask_secrets, may_contain_secret
from studwork.functions.python_columns import apply_arrow_udf
from studwork.operators.frames import with_column_evaluated_once
from studwork.session import limit_arrow_batches


def redact(events: DataFrame) -> DataFrame:
    """Mask typed passwords, and secrets in every other string under each event's ``data``.

    Only strings containing a secret are rewritten; the rest of ``event_json`` is preserved byte
    for byte. ``data`` is replaced by the redacted ``text`` and ``href``, plus a ``changed`` flag set
    if either was modified. Most events contain no potential secrets and are not sent to Python.
    """
    limit_arrow_batches(events.sparkSession)
    raw_json = col("event_json")
    is_candidate = (col("data.inputType") == "password") | may_contain_secret(raw_json)
    return_type = "struct<event_json: string, text: string, href: string>"
    redacted = apply_arrow_udf(
        partial(_redact_event, Reader()), return_type, when(is_candidate, raw_json)
    )
    output_fields = coalesce(redacted, struct("event_json", "data.text", "data.href"))
    return (
        with_column_evaluated_once(events, "after", output_fields)
        .drop("event_json")
        .selectExpr("*", "after.*")
        .withColumn("changed", expr("NOT (text <=> data.text AND href <=> data.href)"))
        .drop("data", "after")
    )


def _redact_event(reader: Reader, event_json: str | None) -> tuple | None:
    def redact_data(data_json: str, data: Any) -> str:
        if (
            as_object(data).get("inputType") == "password"
            and data.get("text") is not None
        ):
            data_json = reader.edit_member(
                data_json, "text", lambda *_: json.dumps(PASSWORD_MASK)
            )
        return transform_string_values(data_json, mask_secrets)

    if event_json is None:
        return None
    redacted_json = reader.edit_member(event_json, "data", redact_data)
    redacted_data = as_object(reader.members(redacted_json).get("data"))
    return (
        redacted_json,
        as_text(redacted_data.get("text")),
        as_text(redacted_data.get("href")),
    )
