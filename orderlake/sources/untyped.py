"""Raw JSON records read without a given schema: each field's type is found in the data.

Types are merged over all records by one aggregation, so they don't depend on how
records are spread over files.  Text that is a number counts as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schema import CONTRACT_FIELDS
from orderlake.sources.json_lines import RECORD_KEY, field_type, json_records

AMOUNTS = ("quantity", "price")
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def number_text(text: Column) -> Column:
    """The text without spaces at both ends where that is a JSON number, else null."""
    return F.when(F.trim(text).rlike(JSON_NUMBER), F.trim(text))


def found_types(records: DataFrame) -> DataFrame:
    """One row for each top-level field of the records (see ``json_records``): its type, and the records that hold it.

    ``type`` is ``bigint``, ``double``, ``boolean`` or ``string``; or ``variant`` where
    values of several kinds, objects or arrays occur.  Nulls take any type, and a field
    that is always null is ``string``.
    """
    fields = records.select(F.explode("vals").alias("field", "value"))
    number = F.try_parse_json(number_text(F.expr("try_variant_get(value, '$', 'string')")))
    value = F.when(F.schema_of_variant("value") == "STRING", F.coalesce(number, F.col("value"))).otherwise(F.col("value"))
    merged = fields.groupBy("field").agg(F.schema_of_variant_agg(value).alias("merged"), F.count("*").alias("records"))
    kind = F.col("merged")
    return merged.select(
        "field",
        F.when(kind.isin("BIGINT", "BOOLEAN", "STRING"), F.lower(kind)).when(kind == "VOID", "string")
        .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "double").otherwise("variant").alias("type"),
        "records")


def read_untyped_records(lines: DataFrame) -> DataFrame:
    """Records of raw JSON text with all their fields, by the types found, in the struct ``fields``.

    Fields of type ``variant`` are given as they were written, as text.
    """
    records = json_records(lines)
    types = {r["field"]: r["type"] for r in found_types(records).orderBy("field").collect()}  # one row per column of the result

    def column(name: str, kind: str) -> Column:
        text = F.col("raw")[name]
        value = text if kind in ("string", "variant") else (F.trim(text) if kind == "boolean" else number_text(text)).try_cast(kind)
        return value.alias(name)

    columns = [column(*t) for t in types.items()]
    return records.select(*RECORD_KEY, *([F.struct(*columns).alias("fields")] if columns else []))


def untyped_orders(records: DataFrame) -> DataFrame:
    """The eight order fields of records whose producers don't keep to the contract's types.

    Quantity and price are numbers, also where they were sent as text; anything else in
    them is null.  Other fields are text as it was written.
    """
    def column(name: str) -> Column:
        text = F.col("raw")[name]
        if name in AMOUNTS:
            return F.when(field_type(name).isin("integer", "number", "string"), number_text(text).cast("double")).alias(name)
        return text.alias(name)

    return records.select(*map(column, CONTRACT_FIELDS))
