"""Jobs over the order topic's messages (Kafka-style envelope rows).

Every message is classified once: empty, a bad frame (wrong magic byte, too
short, unregistered schema id), a bad body, or decoded.  Decoded messages
become typed order rows; the rest are set aside with the reason so the
stream carries on.  All of it is row-local (no shuffle) except the
per-partition reports, which aggregate.  The same functions accept a
streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.avro import (
    FRAME_HEADER_BYTES,
    Field,
    body_decoder,
    body_encoder,
    frame_problem,
    frame_schema_id,
    union_fields,
)
from orderlake.schema import CONTRACT_FIELDS, DECODED_MESSAGE_COLUMNS, ORDER_SCHEMA


def message_key(key: Column) -> Column:
    """The key as text, with bytes that are not UTF-8 replaced; null when the key is null or empty."""
    text = F.make_valid_utf8(key.cast("string"))
    return F.when(key.isNotNull() & (F.length(key) > 0), text)


def classify_messages(messages: DataFrame, registry: dict[int, tuple[Field, ...]]) -> DataFrame:
    """Add ``status`` ('empty', a bad-frame reason, 'bad_body' or 'ok') and the decoded fields."""
    v = F.col("value")
    empty = v.isNull() | (F.length(v) == 0)
    sid = frame_schema_id(v)
    decoded = body_decoder(registry)(sid, v)
    status = (
        F.when(empty, F.lit("empty"))
        .when(frame_problem(v, sorted(registry)).isNotNull(), frame_problem(v, sorted(registry)))
        .when(~F.col("_decoded.body_ok"), F.lit("bad_body"))
        .otherwise(F.lit("ok"))
    )
    fields = [name for name, _ in union_fields(registry)]
    return messages.select(
        "*",
        F.when(~empty & (F.length(v) >= FRAME_HEADER_BYTES), sid).alias("schema_id"),
        decoded.alias("_decoded"),
    ).select(
        *messages.columns,
        "schema_id",
        status.alias("status"),
        *[F.col(f"_decoded.{n}").alias(f"rec_{n}") for n in fields],
    )


def decoded_rows(classified: DataFrame, *others: str) -> DataFrame:
    """Typed order rows of the decoded messages, in the decoded-message layout, and ``others`` of their columns."""
    rec_cols = {c[4:] for c in classified.columns if c.startswith("rec_")}
    out = classified.filter(F.col("status") == "ok").select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("broker_ts"),
        message_key(F.col("key")).alias("message_key"),
        F.col("schema_id").cast("int").alias("schema_id"),
        *[
            (F.col(f"rec_{n}") if n in rec_cols else F.lit(None).cast("string")).alias(n)
            for n in (*CONTRACT_FIELDS, "note")
        ],
        *others,
    )
    return out.select(*DECODED_MESSAGE_COLUMNS, *others)


def decode_order_messages(messages: DataFrame, registry: dict[int, tuple[Field, ...]]) -> DataFrame:
    """One typed row per message whose framed Avro value decodes."""
    return decoded_rows(classify_messages(messages, registry))


def bad_messages(classified: DataFrame) -> DataFrame:
    """Non-empty messages that do not decode, with the reason and value length."""
    return classified.filter(~F.col("status").isin("ok", "empty")).select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("status").alias("reason"),
        F.length("value").cast("int").alias("value_length"),
    )


def recover_messages(classified: DataFrame, registry: dict[int, tuple[Field, ...]]) -> DataFrame:
    """Non-empty messages that do not decode, with the order of those whose body is whole.

    The frame is ignored: where the bytes after it are exactly one record of a registered
    schema, ``recovered`` is true and ``schema_id`` names that schema, the lowest if
    several fit.  Such messages come from producers that write a wrong frame.
    """
    value = F.when(F.length("value") > FRAME_HEADER_BYTES, F.col("value"))
    bad = classified.where(~F.col("status").isin("ok", "empty"))
    tried = bad.select("*", *[body_decoder({i: fields})(F.lit(i), value).alias(f"_as_{i}") for i, fields in sorted(registry.items())])

    def fitting(name: str, kind: str) -> Column:
        found = F.lit(None).cast(kind)
        for i, fields in sorted(registry.items(), reverse=True):
            own = F.lit(i) if name == "schema_id" else F.col(f"_as_{i}.{name}") if name in {f.name for f in fields} else F.lit(None)
            found = F.when(F.col(f"_as_{i}.body_ok"), own.cast(kind)).otherwise(found)
        return found.alias(name)

    kinds = {f.name: f.dataType.simpleString() for f in ORDER_SCHEMA} | {"note": "string"}
    return tried.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("status").alias("reason"),
        fitting("schema_id", "int"),
        *[fitting(*k) for k in kinds.items()],
    ).withColumn("recovered", F.col("schema_id").isNotNull())


def watched_messages(classified: DataFrame) -> DataFrame:
    """Every message with its order, or with what is wrong with it: ``state`` is order, empty or error."""
    status = F.col("status")
    fields = [c for c in (*CONTRACT_FIELDS, "note") if f"rec_{c}" in classified.columns]
    return classified.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("broker_ts"),
        F.when(status == "ok", "order").when(status == "empty", "empty").otherwise("error").alias("state"),
        F.when(~status.isin("ok", "empty"), status).alias("error"),
        *[F.when(status == "ok", F.col(f"rec_{c}")).alias(c) for c in fields],
    )


def quarantine_bad_messages(messages: DataFrame, registry: dict[int, tuple[Field, ...]]) -> DataFrame:
    return bad_messages(classify_messages(messages, registry))


def message_key_audit(decoded: DataFrame) -> DataFrame:
    """Decoded messages whose key is missing or differs (byte for byte) from the order id."""
    return decoded.filter(~F.col("message_key").eqNullSafe(F.col("order_id"))).select(
        "partition",
        "offset",
        "message_key",
        "order_id",
        F.when(F.col("message_key").isNull(), "missing_key").otherwise("mismatch").alias("status"),
    )


def topic_partition_stats(classified: DataFrame) -> DataFrame:
    """Per topic partition: messages, empty, decoded and bad values, offset and time ranges."""
    s = F.col("status")
    return classified.groupBy(F.col("partition").cast("int").alias("partition")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(s == "empty", 1)).alias("empty_values"),
        F.count(F.when(s == "ok", 1)).alias("decoded"),
        F.count(F.when(~s.isin("ok", "empty"), 1)).alias("bad"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def replay_from_time(messages: DataFrame, start: str) -> DataFrame:
    """Messages from each partition's first message at or after ``start`` (UTC) onward.

    The start offsets are one row per topic partition; later offsets are
    included whatever their broker time, as a consumer seeking by time does.
    """
    starts = (
        messages.filter(F.col("timestamp") >= F.to_timestamp(F.lit(start)))
        .groupBy("partition")
        .agg(F.min("offset").alias("start_offset"))
    )
    return (
        messages.join(F.broadcast(starts), "partition")
        .filter(F.col("offset") >= F.col("start_offset"))
        .drop("start_offset")
    )


def publishable(raw: DataFrame) -> Column:
    """All eight contract fields are present."""
    cond = F.lit(True)
    for f in CONTRACT_FIELDS:
        cond = cond & F.col(f).isNotNull()
    return cond


def publish_messages(raw: DataFrame, fields: tuple[Field, ...], schema_id: int, *others: str) -> DataFrame:
    """Keyed topic messages for rows meeting the contract: UTF-8 key, framed Avro value, and ``others`` of their columns."""
    encode = body_encoder(fields, schema_id)
    names = [f.name for f in fields]
    return raw.filter(publishable(raw)).select(
        F.encode(F.col("order_id"), "UTF-8").alias("key"),
        encode(F.struct(*[F.col(n) for n in names])).alias("value"),
        *others,
    )


def avro_json_size_ratio(classified: DataFrame, registry: dict[int, tuple[Field, ...]]) -> DataFrame:
    """Avro body bytes against the same records as compact JSON, one row.

    Over the decoded messages: Avro bytes are the value lengths minus the 5
    frame bytes; the JSON object has the record's fields in schema order
    (``note`` only under schemas that define it), nulls written, measured in
    UTF-8 bytes.  One pass over the classified messages, no join.
    """
    ok = classified.filter(F.col("status") == "ok")
    json_text = None
    for sid, fields in sorted(registry.items()):
        js = F.to_json(
            F.struct(*[F.col(f"rec_{f.name}").alias(f.name) for f in fields]), {"ignoreNullFields": "false"}
        )
        json_text = (json_text if json_text is not None else F).when(F.col("schema_id") == sid, js)
    if json_text is None:
        json_text = F.lit(None).cast("string")
    return ok.agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.length("value") - FRAME_HEADER_BYTES).cast("bigint").alias("avro_bytes"),
        F.sum(F.octet_length(json_text)).cast("bigint").alias("json_bytes"),
    ).withColumn("ratio", F.col("json_bytes") / F.col("avro_bytes"))


def schema_compatibility(contract_schemas: DataFrame) -> DataFrame:
    """Each registered version against the latest earlier version of its subject.

    ``backward_compatible`` holds when every added field has a default and
    every shared field keeps its type, so readers of the new version can read
    data written under the old one.
    """
    from pyspark.sql import Window

    # Each field object as a map of its keys to JSON text: a union type reads as
    # its JSON array text, and a "default" key is present even when its value
    # is null.  Schemas that are not records have no fields.
    doc = F.from_json("schema_text", "struct<fields: array<map<string, string>>>")
    listed = F.coalesce(doc["fields"], F.array().cast("array<map<string, string>>"))
    fields = contract_schemas.select(
        "subject",
        "version",
        F.transform(
            listed,
            lambda f: F.struct(
                f["name"].alias("name"),
                f["type"].alias("type"),
                F.map_contains_key(f, F.lit("default")).alias("has_default"),
            ),
        ).alias("fields"),
    )
    w = Window.partitionBy("subject").orderBy("version")
    paired = fields.select(
        "subject",
        "version",
        "fields",
        F.lag("version").over(w).alias("previous_version"),
        F.lag("fields").over(w).alias("prev_fields"),
    ).filter(F.col("previous_version").isNotNull())
    new_names = F.transform("fields", lambda f: f["name"])
    old_names = F.transform("prev_fields", lambda f: f["name"])
    added = F.array_sort(F.array_except(new_names, old_names))
    removed = F.array_sort(F.array_except(old_names, new_names))
    added_ok = F.forall(
        F.filter("fields", lambda f: ~F.array_contains(old_names, f["name"])), lambda f: f["has_default"]
    )
    same_types = F.forall(
        F.filter("fields", lambda f: F.array_contains(old_names, f["name"])),
        lambda f: F.exists("prev_fields", lambda g: (g["name"] == f["name"]) & (g["type"] == f["type"])),
    )
    return paired.select(
        "subject",
        F.col("version").cast("int").alias("version"),
        F.col("previous_version").cast("int").alias("previous_version"),
        added.alias("added_fields"),
        removed.alias("removed_fields"),
        (added_ok & same_types).alias("backward_compatible"),
    )

