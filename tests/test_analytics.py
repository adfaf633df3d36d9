"""Approximate, sampled and learned results checked against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.operators.forecast import demand_forecast, hourly_counts


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {(r.store_id, r.order_date): r.customers for r in jobs.distinct_customers_by_store_day(spark, sf001).collect()}
    approx = {(r.store_id, r.order_date): r.customers for r in jobs.approx_distinct_customers_by_store_day(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    within5 = 0
    for k, c in exact.items():
        a = approx[k]
        if c == 0:
            assert a == 0
        if c < 40:
            assert abs(a - c) <= 2
        assert abs(a - c) <= 0.15 * c + 1e-9 or c < 40
        within5 += abs(a - c) <= 0.05 * c
    assert within5 >= 0.95 * len(exact)


def test_quantiles_rank_bounds(spark, sf001):
    cur = jobs.curated_orders(spark, sf001).filter("revenue IS NOT NULL")
    values = defaultdict(list)
    for r in cur.select("store_id", "revenue").collect():
        values[r.store_id].append(r.revenue)
    for r in jobs.approx_order_value_quantiles(spark, sf001).collect():
        vals = sorted(values[r.store_id])
        n = len(vals)
        assert r.orders == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rank - target) <= slack for rank in ranks), (r.store_id, q)


def test_top_customers(spark, sf001):
    cur = jobs.curated_orders(spark, sf001).filter("customer_id IS NOT NULL")
    counts = Counter(r.customer_id for r in cur.select("customer_id").collect())
    n = sum(counts.values())
    top = jobs.approx_top_customers(spark, sf001).collect()
    assert [r.rank for r in top] == list(range(1, min(20, len(counts)) + 1))
    for r in top:
        assert counts[r.customer_id] <= r.est_orders <= counts[r.customer_id] + 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    returned = {r.customer_id for r in top}
    assert all(c in returned for c, k in counts.items() if k > twentieth + 0.001 * n)


def test_sample_is_a_bounded_subset(spark, sf001):
    cur = jobs.curated_orders(spark, sf001)
    per_store = Counter(r.store_id for r in cur.select("store_id").collect())
    rows = Counter(tuple(r) for r in cur.collect())
    sample = jobs.sample_orders_by_store(spark, sf001).collect()
    got = Counter(tuple(r) for r in sample)
    assert all(rows[k] >= v for k, v in got.items())
    kept = Counter(r.store_id for r in sample)
    for store, n in per_store.items():
        assert abs(kept[store] - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    again = Counter(tuple(r) for r in jobs.sample_orders_by_store(spark, sf001).collect())
    assert again == got


def test_segments_are_a_kmeans_fixed_point(spark, sf001):
    rows = jobs.customer_segments(spark, sf001).collect()
    feats = {r.customer_id: (r.f_orders, r.f_revenue, r.f_recency) for r in rows}
    seg = {r.customer_id: r.segment for r in rows}
    assert set(seg.values()) == {0, 1, 2, 3}
    assert "customer_0" not in seg
    cents = {}
    for s in range(4):
        members = [feats[c] for c in seg if seg[c] == s]
        cents[s] = tuple(sum(m[i] for m in members) / len(members) for i in range(3))
    for c, f in feats.items():
        d = {s: sum((f[i] - cents[s][i]) ** 2 for i in range(3)) for s in cents}
        assert d[seg[c]] <= min(d.values()) + 1e-9
    for i in range(3):
        vals = [f[i] for f in feats.values()]
        assert abs(sum(vals) / len(vals)) < 1e-9


def test_forecast_beats_last_week(spark, sf001):
    cur = jobs.curated_orders(spark, sf001)
    pred = {
        (r.store_id, r.order_date, r.order_hour): r.predicted_orders
        for r in demand_forecast(cur, start="2025-11-24", horizon_days=7).collect()
    }
    assert all(v >= 0 for v in pred.values())
    counts = {(r.store_id, r.order_date, r.order_hour): r.orders for r in hourly_counts(cur).collect()}
    stores = {s for s, d, h in counts if d < "2025-11-24"}
    assert {k[0] for k in pred} == stores and len(pred) == 7 * 24 * len(stores)
    import datetime as dt

    err = naive = 0.0
    for (s, d, h), p in pred.items():
        actual = counts.get((s, d, h), 0)
        week_before = (dt.date.fromisoformat(d) - dt.timedelta(days=7)).isoformat()
        err += abs(actual - p)
        naive += abs(actual - counts.get((s, week_before, h), 0))
    assert err <= 0.9 * naive


def test_recommendations_shape(spark, sf001):
    recs = jobs.drink_recommendations(spark, sf001)
    per_customer = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("drink").alias("d"))
    assert per_customer.filter("n <> 5 OR d <> 5").count() == 0
    drinks = {r.drink for r in jobs.curated_orders(spark, sf001).select("drink").distinct().collect()}
    assert {r.drink for r in recs.select("drink").distinct().collect()} <= drinks


def test_anomaly_scores_cover_every_order(spark, sf001):
    scores = jobs.order_anomaly_scores(spark, sf001)
    assert scores.count() == jobs.curated_orders(spark, sf001).count()
    outliers = {r.order_id for r in jobs.price_outliers(spark, sf001).collect()}
    median_score = scores.agg(F.expr("percentile(anomaly_score, 0.5)")).first()[0]
    flagged = scores.filter(F.col("order_id").isin(list(outliers))).collect()
    assert outliers and all(r.price_score > math.log(5) for r in flagged)
    assert all(r.anomaly_score > median_score for r in flagged)


def test_dedupe_keeps_latest_arrival(spark, odd):
    from orderlake.operators.curate import curate_with
    from orderlake.schema import ARRIVAL_COLUMNS
    from orderlake.sources.tables import read_raw_orders

    rows = curate_with(read_raw_orders(spark, odd), *ARRIVAL_COLUMNS, "source_file").collect()
    best = {}
    for r in rows:
        k = (r.arrival_year, r.arrival_month, r.arrival_day, r.arrival_hour, r.source_file)
        if r.order_id not in best or k > best[r.order_id][0]:
            best[r.order_id] = (k, [])
        if k == best[r.order_id][0]:
            best[r.order_id][1].append(tuple(r)[:11])
    got = jobs.dedupe_curated_orders(spark, odd).collect()
    assert len(got) == len({r.order_id for r in got}) == len(best)
    for r in got:
        assert tuple(r) in best[r.order_id][1]


def test_sessions_match_brute_force(spark):
    import datetime as dt

    from orderlake.operators.customers import sessionize_customer_orders
    from orderlake.schema import CURATED_SCHEMA

    base = dt.datetime(2025, 10, 1, 23, 0)
    # Made-up order times: gaps of exactly 30 minutes, repeats, chains across midnight.
    minutes = {
        "customer_1": [0, 30, 60, 61, 61, 200, 230, 231, 300],
        "customer_2": [50, 79, 109, 139, 169, 199, 260, 1500],
        "customer_0": [0, 1],
        "customer_3": [5],
    }
    rows = []
    for c, ms in minutes.items():
        for i, m in enumerate(ms):
            t = base + dt.timedelta(minutes=m, seconds=i % 2)
            rows.append((f"{c}-{i}", "S", "POS", "Latte", 1, 2.5, 2.5, c, t, "d", "h"))
    df = spark.createDataFrame(rows, CURATED_SCHEMA)
    want = Counter()
    for c, ms in minutes.items():
        if c == "customer_0":
            continue
        ts = sorted(base + dt.timedelta(minutes=m, seconds=i % 2) for i, m in enumerate(ms))
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > dt.timedelta(minutes=30):
                want[(c, start, prev, n)] += 1
                start, n = t, 0
            n += 1
            prev = t
        want[(c, start, prev, n)] += 1
    got = Counter((r.customer_id, r.session_start, r.session_end, r.orders) for r in sessionize_customer_orders(df).collect())
    assert got == want


def test_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    want = Counter(tuple(r) for r in jobs.sample_orders_by_store(spark, sf001).collect())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert Counter(tuple(r) for r in jobs.sample_orders_by_store(spark, sf001).collect()) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_segments_that_have_not_settled_are_an_error(spark):
    from orderlake.operators.learning import FEATURES, kmeans_segments

    rows = spark.createDataFrame([(float(i), float(i % 3), 0.0) for i in range(9)], list(FEATURES))
    with pytest.raises(RuntimeError):
        kmeans_segments(rows, k=2, max_rounds=0)


def test_large_amounts_stay_in_totals(spark):
    from orderlake.functions.orders import exact_sum

    assert spark.createDataFrame([(1e21,), (1.0,)], "x double").agg(exact_sum("x")).first()[0] == 1e21 + 1
