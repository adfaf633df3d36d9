"""Raw zone text: JSON lines and one-line JSON arrays, judged field by field.

Each line is parsed once into a variant (Spark's semi-structured type), which
tells objects from arrays and gives every field's JSON type, and once as a
map of field name to raw JSON text, which keeps what the variant normalises
away (``2.0`` stays ``2.0``).  A line holding an object is one record
(element 0); a line holding an array gives one record per object element,
numbered from 1.  Blank, ``null``, scalar and unparseable lines give no
record; unparseable ones are kept apart for inspection.

Everything is a row-local JVM expression (no Python, no shuffle), so parsing
scales with the number of lines and runs inside whole-stage code generation
where Spark can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schema import CONTRACT_FIELDS

STRING_FIELDS = ("order_id", "store_id", "system", "drink", "timestamp", "customer_id")
RECORD_KEY = ("file_key", "line_no", "element")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _clean_text(line: Column) -> Column:
    """The line without a leading byte-order mark."""
    return F.regexp_replace(line, "^﻿", "")


def _kind(v: Column) -> Column:
    """'object', 'array', 'other' for a parsed value; null when it did not parse."""
    s = F.schema_of_variant(v)
    return F.when(v.isNull(), F.lit(None)).when(s.startswith("OBJECT"), "object").when(s.startswith("ARRAY"), "array").otherwise("other")


def json_type(variant_type: Column, raw: Column) -> Column:
    """JSON type name of a field from its variant type and raw text.

    integer means a number written without fraction or exponent; other
    numbers are number.
    """
    return (
        F.when(variant_type.isNull(), F.lit(None))
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(raw.rlike(r"^-?[0-9]+$"), "integer")
        .otherwise("number")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``text`` (BOM removed), parsed variant ``v`` and ``kind``."""
    text = _clean_text(F.col("line"))
    return lines.select("file_key", "line_no", "line", text.alias("text")).withColumn(
        "v", F.try_parse_json("text")
    ).withColumn("kind", _kind(F.col("v")))


def json_records(lines: DataFrame) -> DataFrame:
    """One row per record: file_key, line_no, element, ``vals`` and ``raw`` field maps.

    ``vals`` maps field name to its variant value, ``raw`` to its raw JSON
    text (string values unquoted).
    """
    array = F.col("kind") == "array"
    values = F.when(array, F.expr("try_variant_get(v, '$', 'array<variant>')")).otherwise(F.array("v"))
    texts = F.when(array, F.from_json("text", "array<string>")).otherwise(F.array("text"))
    items = parse_lines(lines).where(F.col("kind").isin("object", "array")).select(
        "file_key", "line_no", "kind", F.posexplode(F.arrays_zip(values.alias("value"), texts.alias("text"))).alias("pos", "item"))
    return items.where(F.schema_of_variant("item.value").startswith("OBJECT")).select(
        "file_key",
        F.col("line_no").cast("int").alias("line_no"),
        F.when(array, F.col("pos") + 1).otherwise(0).cast("int").alias("element"),
        F.expr("try_variant_get(item.value, '$', 'map<string,variant>')").alias("vals"),
        F.from_json("item.text", "map<string,string>").alias("raw"),
    )


def field_type(name: str) -> Column:
    """JSON type of field ``name`` in a record, null when the record lacks it."""
    return json_type(F.schema_of_variant(F.col("vals")[name]), F.col("raw")[name])


def typed_fields() -> list[Column]:
    """The eight contract fields typed as the order schema; other JSON types read as null."""
    out = []
    for f in CONTRACT_FIELDS:
        t = field_type(f)
        raw = F.col("raw")[f]
        if f == "quantity":
            big = raw.try_cast("bigint")
            val = F.when((t == "integer") & big.between(INT_MIN, INT_MAX), big.cast("int"))
        elif f == "price":
            val = F.when(t.isin("integer", "number"), raw.try_cast("double"))
        else:
            val = F.when(t == "string", raw)
        out.append(val.alias(f))
    return out


def read_json_records(lines: DataFrame) -> DataFrame:
    """Typed order records of raw JSON text: file_key, line_no, element and the eight fields."""
    return json_records(lines).select(*RECORD_KEY, *typed_fields())


def unparseable_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not JSON, kept with their file and line number."""
    parsed = parse_lines(lines)
    return parsed.filter(F.col("v").isNull() & (F.trim(F.col("text")) != "")).select(
        "file_key", F.col("line_no").cast("int").alias("line_no"), "line"
    )


def contract_violations() -> Column:
    """Array of contract fields a record fails, in contract order; empty when valid."""
    checks = []
    for f in CONTRACT_FIELDS:
        t = field_type(f)
        if f == "quantity":
            big = F.col("raw")[f].try_cast("bigint")
            ok = (t == "integer") & big.between(INT_MIN, INT_MAX)
        elif f == "price":
            ok = t.isin("integer", "number")
        else:
            ok = t == "string"
        checks.append(F.when(~F.coalesce(ok, F.lit(False)), F.lit(f)))
    return F.array_compact(F.array(*checks))


def checked_records(lines: DataFrame) -> DataFrame:
    """Typed order records with ``valid`` and the failing contract fields in ``bad_fields``."""
    checked = json_records(lines).select(*RECORD_KEY, contract_violations().alias("bad_fields"), *typed_fields())
    return checked.withColumn("valid", F.size("bad_fields") == 0)


def validate_records(lines: DataFrame) -> DataFrame:
    """Every record with ``valid`` and the failing contract fields in ``bad_fields``."""
    return checked_records(lines).select(*RECORD_KEY, "valid", "bad_fields")


def schema_drift(lines: DataFrame) -> DataFrame:
    """Records per (top-level field, JSON type), plus 'missing' for absent contract fields."""
    def seen(k: Column) -> Column:
        return F.struct(k.alias("field"), json_type(F.schema_of_variant(F.col("vals")[k]), F.col("raw")[k]).alias("json_type"))

    absent = F.filter(F.array(*map(F.lit, CONTRACT_FIELDS)), lambda k: ~F.map_contains_key("vals", k))
    missing = F.transform(absent, lambda k: F.struct(k.alias("field"), F.lit("missing").alias("json_type")))
    fields = json_records(lines).select(F.inline(F.concat(F.transform(F.map_keys("vals"), seen), missing)))
    return fields.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("records"))
