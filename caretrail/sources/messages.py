"""The JSON encounter feed: typed parsing, rejection reasons and type checks.

Payloads are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps each value's JSON type, so a text field holding a number is told apart
from one holding the same digits as a string.  Everything runs JVM-side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.time import run_timestamp

# Encounter fields carried as JSON strings.
TEXT_FIELDS = ("encounter_id", "patient_mrn", "diagnosis", "hospital", "primary_provider")
# Encounter fields carried as yyyy-MM-dd strings.
DATE_FIELDS = ("admission_date", "discharge_date")

MALFORMED_JSON = "malformed_json"
BAD_TYPE = "bad_type"
BAD_DATE = "bad_date"

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

PARSED_COLUMNS = [
    "message_id",
    "received_at",
    "source_system",
    "encounter_id",
    "patient_mrn",
    "admission_date",
    "discharge_date",
    "diagnosis",
    "hospital",
    "primary_provider",
]


def _end_mark(payload: Column) -> Column:
    """What follows a payload when it is parsed: its own hash, which no payload
    can hold."""
    return F.md5(payload.cast("binary"))


def _wrapped(payload: Column) -> Column:
    """The payload and an end mark as the two elements of a JSON array.
    Parsers ignore what follows a complete value; here such text ends the
    array early or puts itself between payload and mark."""
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), _end_mark(payload), F.lit('"]')))


def with_variant(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``_doc``: the payload as a VARIANT when it is exactly one complete
    JSON object, else null."""
    arr = F.col("_wrapped")
    first = F.try_variant_get(arr, "$[0]", "variant")
    single = (F.try_variant_get(arr, "$[1]", "string") == _end_mark(F.col(payload))) & F.try_variant_get(
        arr, "$[2]", "variant"
    ).isNull()
    is_object = F.schema_of_variant(first).startswith("OBJECT")
    return (
        df.withColumn("_wrapped", _wrapped(F.col(payload)))
        .withColumn("_doc", F.when(single & is_object, first))
        .drop("_wrapped")
    )


def _field_type(field: str) -> Column:
    """JSON type of a field: 'STRING', 'VOID' for JSON null, null when absent."""
    return F.schema_of_variant(F.try_variant_get(F.col("_doc"), f"$.{field}", "variant"))


def _field_text(field: str) -> Column:
    return F.try_variant_get(F.col("_doc"), f"$.{field}", "string")


def _is_calendar_date(text: Column) -> Column:
    return text.rlike(ISO_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def _bad_type() -> Column:
    checks = [
        _field_type(f).isNotNull() & ~_field_type(f).isin("STRING", "VOID") for f in TEXT_FIELDS
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def _bad_date() -> Column:
    checks = []
    for f in DATE_FIELDS:
        t = _field_type(f)
        present = t.isNotNull() & (t != "VOID")
        valid = (t == "STRING") & F.coalesce(_is_calendar_date(_field_text(f)), F.lit(False))
        checks.append(present & ~valid)
    return checks[0] | checks[1]


def reject_reason() -> Column:
    """First failing rule of a message with ``_doc`` attached, or null."""
    return (
        F.when(F.col("_doc").isNull(), MALFORMED_JSON)
        .when(_bad_type(), BAD_TYPE)
        .when(_bad_date(), BAD_DATE)
    )


def tag_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``_doc`` and ``reject_reason`` (null when well formed)."""
    return with_variant(messages).withColumn("reject_reason", reject_reason())


def _rows_where(df: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows where ``keep`` holds, computed in one projection.

    A plain filter on a column derived from the parsed payload would be
    pushed below the parse by the optimizer and would inline the parse once
    per field it checks; selecting through a zero-or-one element array keeps
    the parse to one per message."""
    row = F.struct(*columns)
    return df.select(F.inline(F.filter(F.array(row), lambda _: keep)))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Well-formed messages as typed encounter rows; a missing key or JSON
    null gives null, extra keys are ignored."""
    tagged = tag_messages(messages)
    fields = {f: _field_text(f) for f in TEXT_FIELDS}
    fields.update({f: F.try_to_date(_field_text(f), "yyyy-MM-dd") for f in DATE_FIELDS})
    columns = [F.col(c).alias(c) for c in ("message_id", "received_at", "source_system")]
    columns += [fields[c].alias(c) for c in PARSED_COLUMNS[3:]]
    return _rows_where(tagged, F.col("reject_reason").isNull(), columns)


def rejected_messages(messages: DataFrame, run_ts: datetime) -> DataFrame:
    """Messages that fail parsing or typing, unchanged, with the first reason."""
    tagged = tag_messages(messages)
    columns = [
        F.col(c).alias(c)
        for c in ("message_id", "received_at", "source_system", "payload", "reject_reason")
    ] + [run_timestamp(run_ts).alias("quarantine_timestamp")]
    return _rows_where(tagged, F.col("reject_reason").isNotNull(), columns)


def check_types(messages: DataFrame) -> DataFrame:
    """Among messages that are one JSON object: those whose patient id is
    missing, null or not a string, and whose admission date is missing, null
    or not a real yyyy-MM-dd date string."""
    docs = with_variant(messages).filter(F.col("_doc").isNotNull())
    mrn_ok = _field_type("patient_mrn") == "STRING"
    date_ok = (_field_type("admission_date") == "STRING") & F.coalesce(
        _is_calendar_date(_field_text("admission_date")), F.lit(False)
    )
    return docs.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~F.coalesce(mrn_ok, F.lit(False))).cast("long").alias("invalid_mrn"),
        F.count_if(~F.coalesce(date_ok, F.lit(False))).cast("long").alias("invalid_date"),
    ).select(F.lit("DATA_TYPE_CHECK").alias("check_id"), "*")
