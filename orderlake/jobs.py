"""Runnable jobs: each reads the lake tables in ``data_dir`` and returns a DataFrame.

A job is the unit a scheduler runs.  It reads the tables it needs (with
explicit schemas, so no inference pass), applies the operators of this
package, and returns the result lazily unless the job's purpose is a write or
a stream, in which case it writes under the session's shared folder and
returns what it wrote, read back.

Streams and incremental jobs keep their tables and their position in a folder that
is the same in every run over ``data_dir``, so a further run continues after the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import curate as cur
from orderlake.operators import reports as rep
from orderlake.schema import describe_schema
from orderlake.sources.tables import job_folder, read_raw_orders, read_table


def curated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated rows of the raw zone, computed on the fly (narrow, no shuffle)."""
    return cur.curate(read_raw_orders(spark, data_dir))


# --- Reports over curated rows ------------------------------------------------


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total curated revenue per store."""
    return rep.revenue_by_store(curated_orders(spark, data_dir))


def revenue_by_drink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total curated revenue per drink."""
    return rep.revenue_by_drink(curated_orders(spark, data_dir))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total curated revenue per sales channel."""
    return rep.revenue_by_channel(curated_orders(spark, data_dir))


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked by total revenue, highest first."""
    return rep.store_ranking(curated_orders(spark, data_dir))


def drink_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drinks by number of orders with the sum of their unit prices."""
    return rep.drink_popularity(curated_orders(spark, data_dir))


def drink_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue of every drink and store pair, by revenue."""
    return rep.drink_store_revenue(curated_orders(spark, data_dir))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per sales channel, by revenue."""
    return rep.channel_mix(curated_orders(spark, data_dir))


def hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per hour of day, busiest first."""
    return rep.hourly_distribution(curated_orders(spark, data_dir))


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and rounded revenue per store."""
    return rep.store_summary(curated_orders(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hour of day, busiest first."""
    return rep.peak_hours(curated_orders(spark, data_dir))


def drinks_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times each drink was ordered at each store."""
    return rep.drinks_by_store(curated_orders(spark, data_dir))


def preview_curated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five curated rows, values whole."""
    return rep.preview(curated_orders(spark, data_dir), 5)


def hourly_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per store, date and hour."""
    return rep.hourly_store_revenue(curated_orders(spark, data_dir))


def daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, distinct customers and revenue per store and date."""
    return rep.daily_store_revenue(curated_orders(spark, data_dir))


def store_daily_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day orders and revenue per store and date."""
    return rep.store_daily_rolling_7d(curated_orders(spark, data_dir))


def revenue_rollup_store_drink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by store and drink with subtotals and a grand total."""
    return rep.revenue_rollup_store_drink(curated_orders(spark, data_dir))


def top_drinks_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three highest-revenue drinks per store, ties kept."""
    return rep.top_drinks_per_store(curated_orders(spark, data_dir), 3)


def store_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's share of revenue and orders."""
    return rep.store_revenue_share(curated_orders(spark, data_dir))


def channel_share_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of a store's orders and revenue."""
    return rep.channel_share_by_store(curated_orders(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average orders per weekday and hour."""
    return rep.weekday_hour_profile(curated_orders(spark, data_dir))


def drink_hour_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and units per drink and hour of day."""
    return rep.drink_hour_mix(curated_orders(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per drink and quantity, with shares."""
    return rep.basket_size_distribution(curated_orders(spark, data_dir))


def distinct_customers_by_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers per store and date."""
    return rep.distinct_customers_by_store_day(curated_orders(spark, data_dir))


def split_curation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows curation drops, with every rule each breaks, written to a quarantine table."""
    from orderlake.plans.curation import quarantine_rejects
    from orderlake.session import run_folder

    return quarantine_rejects(spark, read_raw_orders(spark, data_dir), run_folder(spark, "curated-zone"))


def curate_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw zone into a partitioned Parquet curated zone, replacing it; read it back."""
    import os

    from orderlake.plans.curation import curate_zone
    from orderlake.session import run_folder

    root = run_folder(spark, "curated-zone")
    return curate_zone(
        spark,
        read_raw_orders(spark, data_dir),
        os.path.join(root, "orders"),
        rejects_path=os.path.join(root, "rejects"),
        schema_report_path=os.path.join(root, "schemas"),
    )


def order_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders serialised as one JSON object per line, nulls written out."""
    from orderlake.sources.lake import order_json

    raw = read_raw_orders(spark, data_dir)
    return raw.select("source_file", order_json(raw).alias("json"))


def _refresh(spark: SparkSession, data_dir: str):
    import os

    from orderlake.plans.refresh import refresh
    from orderlake.session import run_folder
    from orderlake.sources.tables import read_zone_objects

    root = run_folder(spark, "serving")
    count = refresh(
        spark,
        read_raw_orders(spark, data_dir),
        read_zone_objects(spark, data_dir),
        stage_path=os.path.join(root, "stage", "orders"),
        table_location=os.path.join(root, "warehouse", "orders"),
    )
    return count


def refresh_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guard, curate, publish to the stage, replace the serving table; its row count."""
    return _refresh(spark, data_dir)


def serving_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table's rows after a refresh: nine typed columns."""
    from orderlake.plans.refresh import read_serving

    _refresh(spark, data_dir)
    return read_serving(spark)


def serving_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the serving table after a refresh."""
    from orderlake.plans.refresh import read_serving

    _refresh(spark, data_dir)
    return rep.row_count(read_serving(spark))


def describe_order_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the raw, curated and serving order data."""
    from orderlake.plans.refresh import project_serving

    raw = read_raw_orders(spark, data_dir)
    curated = cur.curate(raw)
    serving = project_serving(curated)
    return (
        describe_schema(read_table(spark, data_dir, "raw_orders"), "raw")
        .unionByName(describe_schema(curated, "curated"))
        .unionByName(describe_schema(serving, "serving"))
    )


# --- Customers ----------------------------------------------------------------


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer totals: orders, units, revenue, first and last order, stores."""
    from orderlake.operators.customers import customer_order_summary as summary

    return summary(curated_orders(spark, data_dir))


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: customers seen, new and returning."""
    from orderlake.operators.customers import new_vs_returning_daily as run

    return run(curated_orders(spark, data_dir))


def customer_weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention by first-order week."""
    from orderlake.operators.customers import customer_weekly_cohorts as run

    return run(curated_orders(spark, data_dir))


def sessionize_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer visits split by more than 30 idle minutes."""
    from orderlake.operators.customers import sessionize_customer_orders as run

    return run(curated_orders(spark, data_dir), 30)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means customer segments by frequency, spend and recency."""
    from orderlake.operators.learning import customer_segments as run

    return run(curated_orders(spark, data_dir), 4)


def drink_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five recommended drinks per customer."""
    from orderlake.operators.learning import drink_recommendations as run

    return run(curated_orders(spark, data_dir), 5)


# --- Quality ------------------------------------------------------------------


def data_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per raw arrival date."""
    from orderlake.operators.quality import data_quality_scorecard as run

    return run(read_raw_orders(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids landed more than once."""
    from orderlake.operators.quality import duplicate_deliveries as run

    return run(read_raw_orders(spark, data_dir))


def dedupe_curated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One curated row per order id, the latest-arriving version."""
    from orderlake.operators.quality import dedupe_curated_orders as run

    return run(read_raw_orders(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late, very late and early orders per order date."""
    from orderlake.operators.quality import late_arrival_report as run

    return run(read_raw_orders(spark, data_dir))


# --- Sketches, samples, outliers, forecasts -------------------------------------


def approx_distinct_customers_by_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per store and date."""
    from orderlake.operators.sketches import approx_distinct_customers_by_store_day as run

    return run(curated_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue quantiles per store."""
    from orderlake.operators.sketches import approx_order_value_quantiles as run

    return run(curated_orders(spark, data_dir))


def approx_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 customers with the most orders."""
    from orderlake.operators.sketches import top_customers

    return top_customers(curated_orders(spark, data_dir), 20)


def sample_orders_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one percent sample of curated orders."""
    from orderlake.operators.sketches import sample_orders

    place = F.struct("_metadata.file_path", "_metadata.row_index")
    raw = read_raw_orders(spark, data_dir).withColumn("_place", place)
    return sample_orders(cur.curate_with(raw, "_place"), "_place", 0.01, seed=42)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders priced far above their drink's median."""
    from orderlake.operators.anomalies import price_outliers as run

    return run(curated_orders(spark, data_dir), 5.0)


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hours far above their usual order count."""
    from orderlake.operators.anomalies import hourly_volume_anomalies as run

    return run(rep.hourly_store_revenue(curated_orders(spark, data_dir)))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score of every curated order."""
    from orderlake.operators.anomalies import order_anomaly_scores as run

    return run(curated_orders(spark, data_dir))


def demand_forecast_store_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly order forecast per store for the final week of the data."""
    from orderlake.operators.forecast import demand_forecast

    return demand_forecast(curated_orders(spark, data_dir), start="2025-11-24", horizon_days=7)


# --- Lake listing -------------------------------------------------------------


def raw_zone_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-empty raw data files; fail when there are none."""
    from orderlake.operators.zone import require_raw_data
    from orderlake.sources.tables import read_zone_objects

    return require_raw_data(read_zone_objects(spark, data_dir))


def raw_zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, bytes and write times per raw arrival-hour folder."""
    from orderlake.operators.zone import raw_zone_inventory as run
    from orderlake.sources.tables import read_zone_objects

    return run(read_zone_objects(spark, data_dir))


def stage_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parquet files a serving load reads from the stage."""
    from orderlake.operators.zone import stage_file_listing as run
    from orderlake.sources.tables import read_zone_objects

    return run(read_zone_objects(spark, data_dir))


def stray_objects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket objects that are neither raw data nor stage files."""
    from orderlake.operators.zone import stray_objects
    from orderlake.sources.tables import read_zone_objects

    return stray_objects(read_zone_objects(spark, data_dir))


def stale_stage_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage partitions holding files of several writes."""
    from orderlake.operators.zone import stale_stage_partitions as run
    from orderlake.sources.tables import read_zone_objects

    return run(read_zone_objects(spark, data_dir))


# --- Order topic ----------------------------------------------------------------


def _topic(spark: SparkSession, data_dir: str):
    from orderlake.functions.avro import registered_value_schemas
    from orderlake.sources.tables import read_contract_schemas, read_messages

    return read_messages(spark, data_dir), registered_value_schemas(read_contract_schemas(spark, data_dir))


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order rows of the topic's decodable messages."""
    from orderlake.operators.messages import decode_order_messages as run

    return run(*_topic(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty messages that do not decode, with the reason, written to a quarantine table."""
    import os

    from orderlake.operators.messages import quarantine_bad_messages as run
    from orderlake.session import run_folder

    path = os.path.join(run_folder(spark, "quarantine"), "messages")
    run(*_topic(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages whose key is missing or differs from the order id."""
    from orderlake.operators.messages import decode_order_messages as decode
    from orderlake.operators.messages import message_key_audit as run

    return run(decode(*_topic(spark, data_dir)))


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition delivery report of the order topic."""
    from orderlake.operators.messages import classify_messages, topic_partition_stats as run

    return run(classify_messages(*_topic(spark, data_dir)))


def replay_topic_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message from 2025-11-28T00:00:00 UTC on, per partition."""
    from orderlake.operators.messages import decode_order_messages as decode
    from orderlake.operators.messages import replay_from_time

    messages, registry = _topic(spark, data_dir)
    return decode(replay_from_time(messages, "2025-11-28 00:00:00"), registry)


def publish_orders_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw orders meeting the contract as keyed, schema-1 framed Avro messages.

    The messages are written to the topic (here its offline envelope folder)
    and read back; published and skipped counts are logged.
    """
    import logging
    import os

    from orderlake.functions.avro import registered_value_schemas
    from orderlake.operators.messages import publish_messages, publishable
    from orderlake.session import run_folder
    from orderlake.sources.tables import read_contract_schemas
    from orderlake.streaming.topic import write_topic

    registry = registered_value_schemas(read_contract_schemas(spark, data_dir))
    raw = read_raw_orders(spark, data_dir)
    folder = os.path.join(run_folder(spark, "topic"), "store_orders")
    write_topic(publish_messages(raw, registry[1], 1), folder=folder)
    counts = raw.agg(
        F.count(F.when(publishable(raw), 1)).alias("published"), F.count(F.when(~publishable(raw), 1)).alias("skipped")
    ).first()
    logging.getLogger(__name__).info("published %d orders, skipped %d", counts["published"], counts["skipped"])
    return spark.read.parquet(folder)


def avro_json_size_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much smaller Avro bodies are than the same records as JSON."""
    from orderlake.operators.messages import avro_json_size_ratio as run
    from orderlake.operators.messages import classify_messages

    messages, registry = _topic(spark, data_dir)
    return run(classify_messages(messages, registry), registry)


def schema_compatibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered schema version against the previous one of its subject."""
    from orderlake.operators.messages import schema_compatibility
    from orderlake.sources.tables import read_contract_schemas

    return schema_compatibility(read_contract_schemas(spark, data_dir))


# --- Raw zone text --------------------------------------------------------------


def read_raw_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order records of raw JSON lines and one-line arrays.

    Lines that are not JSON are written to a quarantine table with their file
    and line number.
    """
    import os

    from orderlake.session import run_folder
    from orderlake.sources.json_lines import read_json_records, unparseable_lines
    from orderlake.sources.tables import read_raw_lines

    lines = read_raw_lines(spark, data_dir)
    unparseable_lines(lines).write.parquet(os.path.join(run_folder(spark, "quarantine"), "raw_lines"))
    return read_json_records(lines)


def validate_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw JSON record checked against the message contract.

    One pass writes every checked record to a table partitioned by
    ``valid``; its ``valid=false`` partition is the quarantine of rejected
    records with their failing fields.  The result is that table read back.
    """
    import os

    from orderlake.session import run_folder
    from orderlake.sources.json_lines import validate_records
    from orderlake.sources.tables import read_raw_lines

    path = os.path.join(run_folder(spark, "quarantine"), "records")
    checked = validate_records(read_raw_lines(spark, data_dir))
    checked.write.partitionBy("valid").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select(*checked.columns)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON types seen per top-level field of raw records, and missing contract fields."""
    from orderlake.sources.json_lines import schema_drift
    from orderlake.sources.tables import read_raw_lines

    return schema_drift(read_raw_lines(spark, data_dir))


def curate_untyped_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate raw JSON text without a given schema, keeping numbers sent as text or with fractions.

    The type found for every field is kept in a table beside the curated zone.
    """
    from orderlake.plans.curation import curate_untyped_zone
    from orderlake.session import run_folder
    from orderlake.sources.tables import read_raw_lines

    return curate_untyped_zone(read_raw_lines(spark, data_dir), run_folder(spark, "untyped-zone"))


# --- Streams --------------------------------------------------------------------


def _decoded_stream(spark: SparkSession, data_dir: str):
    from orderlake.functions.avro import registered_value_schemas
    from orderlake.operators.messages import decode_order_messages as decode
    from orderlake.sources.tables import read_contract_schemas, stream_source
    from orderlake.streaming.topic import message_stream

    registry = registered_value_schemas(read_contract_schemas(spark, data_dir))
    stream = message_stream(spark, **stream_source(spark, data_dir, "order_messages"))
    return decode(stream, registry)


def _land(spark: SparkSession, data_dir: str, root: str | None) -> str:
    import os

    from orderlake.functions.avro import registered_value_schemas
    from orderlake.sources.tables import read_contract_schemas, stream_source
    from orderlake.streaming.topic import message_stream, start_landing

    root = root or job_folder(spark, "ingest", data_dir, "order_messages")
    registry = registered_value_schemas(read_contract_schemas(spark, data_dir))
    stream = message_stream(spark, **stream_source(spark, data_dir, "order_messages"))
    start_landing(stream, registry, root, os.path.join(root, "_checkpoint")).awaitTermination()
    return root


def ingest_order_topic(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the topic's decodable orders in the raw zone by arrival hour; read it back.

    A further run on the same ``root`` lands only messages that arrived since.
    """
    from orderlake.streaming.topic import RAW_ZONE, read_landed

    return read_landed(spark, f"{_land(spark, data_dir, root)}/{RAW_ZONE}")


def ingest_batch_metrics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per landing micro-batch: messages read, empty, decoded, set aside and rows written."""
    from orderlake.streaming.topic import landing_metrics

    return landing_metrics(spark, _land(spark, data_dir, root)).drop("run")


def refresh_from_topic(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole flow from the topic: land new messages, curate the raw zone, publish the stage, reload the serving table.

    Returns the serving table.  The run fails before curation when the raw zone holds no data.
    """
    import hashlib
    import logging

    from orderlake.plans.refresh import read_serving, refresh
    from orderlake.sources.lake import zone_objects
    from orderlake.streaming.topic import RAW_ZONE, read_landed

    root = _land(spark, data_dir, root)
    namespace = f"topic_{hashlib.sha256(root.encode()).hexdigest()[:8]}"
    raw = read_landed(spark, f"{root}/{RAW_ZONE}")
    loaded = refresh(spark, raw, zone_objects(spark, root), f"{root}/stage/orders", f"{root}/serving/orders", namespace)
    logging.getLogger(__name__).info("the serving table holds %d rows", loaded.first()["row_count"])
    return read_serving(spark, namespace)


def recover_quarantined_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Orders of messages whose frame is wrong but whose body is whole, landed in the raw zone."""
    from orderlake.streaming.topic import land_recovered

    return land_recovered(*_topic(spark, data_dir), root or job_folder(spark, "recovered", data_dir, "order_messages"))


def stream_publish_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish raw JSON records that meet the message contract as they arrive; the messages published so far.

    A further run on the same ``root`` publishes only records that arrived since.
    """
    from orderlake.functions.avro import registered_value_schemas
    from orderlake.sources.json_lines import RECORD_KEY
    from orderlake.sources.tables import read_contract_schemas, read_raw_lines, stream_source
    from orderlake.streaming.publish import read_published, start_publishing

    root = root or job_folder(spark, "published", data_dir, "raw_order_lines")
    registry = registered_value_schemas(read_contract_schemas(spark, data_dir))
    source = stream_source(spark, data_dir, "raw_order_lines")
    reader = spark.readStream.schema(read_raw_lines(spark, data_dir).schema).option("pathGlobFilter", source["file_glob"])
    start_publishing(reader.parquet(source["folder"]), registry[1], 1, root, f"{root}/_checkpoint").awaitTermination()
    return read_published(spark, root).select(*RECORD_KEY, "key", "value")


def watch_order_topic(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every message of the topic as it arrives, with its order or what is wrong with it."""
    from orderlake.functions.avro import registered_value_schemas
    from orderlake.sources.tables import read_contract_schemas, stream_source
    from orderlake.streaming.topic import message_stream, start_watch

    root = root or job_folder(spark, "watched-topic", data_dir, "order_messages")
    registry = registered_value_schemas(read_contract_schemas(spark, data_dir))
    stream = message_stream(spark, **stream_source(spark, data_dir, "order_messages"))
    start_watch(stream, registry, f"{root}/messages", f"{root}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/messages")


def land_topic_in_daily_runs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the topic by one run per day, and account for every message run by run."""
    from orderlake.streaming.topic import land_daily

    return land_daily(*_topic(spark, data_dir), root or job_folder(spark, "daily-landing", data_dir, "order_messages"))


def streaming_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running orders and revenue per store over the message stream."""
    import os

    from orderlake.plans.merge import read_merged
    from orderlake.streaming.orders import start_revenue_by_store

    root = job_folder(spark, "store-totals", data_dir, "order_messages")
    out = os.path.join(root, "totals")
    start_revenue_by_store(_decoded_stream(spark, data_dir), out, os.path.join(root, "_checkpoint")).awaitTermination()
    return read_merged(spark, out)


def windowed_store_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time windows per store over the message stream, late messages kept."""
    import os

    from orderlake.plans.merge import read_merged
    from orderlake.streaming.orders import start_windowed_revenue

    root = job_folder(spark, "store-windows", data_dir, "order_messages")
    table = os.path.join(root, "windows")
    start_windowed_revenue(_decoded_stream(spark, data_dir), table, os.path.join(root, "_checkpoint")).awaitTermination()
    return read_merged(spark, table).select("window_start", "store_id", "orders", "revenue")


def late_dropping_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly store windows closed by a two-hour watermark; later messages dropped."""
    import os

    from orderlake.streaming.orders import start_closing_windows

    root = job_folder(spark, "closed-windows", data_dir, "order_messages")
    out = os.path.join(root, "windows")
    start_closing_windows(
        _decoded_stream(spark, data_dir), out, os.path.join(root, "_checkpoint"), delay="2 hours"
    ).awaitTermination()
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, store_id string, orders bigint, revenue double"
    ).parquet(out)


def _delivery_table(spark: SparkSession, data_dir: str, keep: str) -> DataFrame:
    import os

    from orderlake.plans.merge import read_merged
    from orderlake.schema import DECODED_MESSAGE_COLUMNS
    from orderlake.streaming.orders import start_delivery_table

    root = job_folder(spark, f"deliveries-{keep}", data_dir, "order_messages")
    table = os.path.join(root, "orders")
    start_delivery_table(
        _decoded_stream(spark, data_dir), table, os.path.join(root, "_checkpoint"), keep=keep
    ).awaitTermination()
    cols = ["order_id"] + [c for c in DECODED_MESSAGE_COLUMNS if c != "order_id"]
    return read_merged(spark, table).select(*cols)


def dedupe_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery of every order id in the message stream."""
    return _delivery_table(spark, data_dir, "min")


def stream_upsert_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivery of every order id, merged into a table each micro-batch."""
    return _delivery_table(spark, data_dir, "max")


def stream_curate_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate landed raw files continuously into the partitioned curated zone."""
    import os

    from orderlake.schema import RAW_ORDER_SCHEMA
    from orderlake.session import use_order_settings
    from orderlake.sources.lake import read_curated
    from orderlake.sources.tables import stream_source
    from orderlake.streaming.orders import start_stream_curation

    use_order_settings(spark)
    root = job_folder(spark, "stream-curated", data_dir, "raw_orders")
    out = os.path.join(root, "orders")
    source = stream_source(spark, data_dir, "raw_orders")
    raw = spark.readStream.schema(RAW_ORDER_SCHEMA).option("pathGlobFilter", source["file_glob"]).parquet(source["folder"])
    start_stream_curation(raw, out, os.path.join(root, "_checkpoint")).awaitTermination()
    return read_curated(spark, out)


# --- Incremental and maintenance jobs ------------------------------------------------


def incremental_curate_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate new raw arrival hours in increments, rewriting only touched partitions."""
    import os

    from orderlake.plans.incremental import curate_incrementally

    zone = os.path.join(job_folder(spark, "incremental-curated", data_dir, "raw_orders"), "orders")
    return curate_incrementally(spark, read_raw_orders(spark, data_dir), zone, max_hours=1000)


def upsert_serving_by_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each arrival hour's curated orders into the serving table by order id."""
    import os

    from orderlake.plans.incremental import upsert_incrementally

    table = os.path.join(job_folder(spark, "serving-merge", data_dir, "raw_orders"), "orders")
    return upsert_incrementally(spark, read_raw_orders(spark, data_dir), table, max_hours=1000)


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw zone's records into few files per arrival hour; read them back."""
    import os

    from orderlake.plans.compaction import compact_records
    from orderlake.session import run_folder

    out = os.path.join(run_folder(spark, "raw-compaction"), "orders")
    return compact_records(read_raw_orders(spark, data_dir), out)


# --- Merchandising ----------------------------------------------------------------


def store_drink_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drink's share of a store's orders against its share chain-wide."""
    return rep.store_drink_affinity(curated_orders(spark, data_dir))


def daily_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, revenue, order value, stores and customers per order date."""
    return rep.daily_order_kpis(curated_orders(spark, data_dir))


def curated_zone_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw zone, then report files and bytes per curated partition."""
    import os

    from orderlake.plans.curation import curate_zone, zone_file_sizes
    from orderlake.session import run_folder

    zone = os.path.join(run_folder(spark, "curated-zone"), "orders")
    curate_zone(spark, read_raw_orders(spark, data_dir), zone)
    return zone_file_sizes(spark, zone)
