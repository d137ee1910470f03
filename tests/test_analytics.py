"""Approximate, sampled, graph and forecast jobs against brute force and held-out data."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridload.model import NYC, RAW_TRIP_SCHEMA
from gridload.operators import approx, flows, graphs
from gridload.operators.forecast import fit_profile, forecast
from gridload.operators.load import cell_passenger_sum, load_factors
from gridload.operators.trips import counted_endpoints
from gridload.plans import analytics
from gridload.plans.core import PICKUP
from gridload.sources.trips import read_trip_records, typed_trips


@pytest.fixture(scope="module")
def trips(spark, sf001):
    return typed_trips(read_trip_records(spark, sf001)).cache()


def test_distinct_cabs_within_bounds(trips):
    est = {(r.x_index, r.y_index): (r.trips, r.cabs) for r in approx.approx_distinct_cabs_per_cell(trips).collect()}
    exact = {
        (r.x_index, r.y_index): r.n
        for r in trips.where(F.col("pickup_longitude").between(NYC.left, NYC.right) & F.col("pickup_latitude").between(NYC.bottom, NYC.top))
        .select(
            F.floor((F.col("pickup_longitude") - NYC.left) / NYC.cell_width).cast("int").alias("x_index"),
            F.floor((F.col("pickup_latitude") - NYC.bottom) / NYC.cell_height).cast("int").alias("y_index"),
            "medallion",
        )
        .groupBy("x_index", "y_index")
        .agg(F.countDistinct("medallion").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    close = sum(abs(est[k][1] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(abs(est[k][1] - exact[k]) <= 0.15 * exact[k] and 1 <= est[k][1] <= est[k][0] for k in exact)


def test_duration_quantiles_within_rank_error(trips):
    got = {(r.x_index, r.y_index): r for r in approx.approx_trip_duration_quantiles(trips).collect()}
    sample = sorted(got, key=lambda k: -got[k].trips)[:20]
    for key in sample:
        x, y = key
        durs = sorted(
            r[0]
            for r in trips.where(
                F.col("pickup_longitude").between(NYC.left, NYC.right)
                & F.col("pickup_latitude").between(NYC.bottom, NYC.top)
                & (F.col("dropoff_datetime") >= F.col("pickup_datetime"))
                & (F.floor((F.col("pickup_longitude") - NYC.left) / NYC.cell_width) == x)
                & (F.floor((F.col("pickup_latitude") - NYC.bottom) / NYC.cell_height) == y)
            )
            .select(F.unix_timestamp("dropoff_datetime") - F.unix_timestamp("pickup_datetime"))
            .collect()
        )
        n = len(durs)
        assert got[key].trips == n
        for q, v in ((0.5, got[key].median_sec), (0.9, got[key].p90_sec)):
            ranks = [i + 1 for i, d in enumerate(durs) if d == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_busiest_cells_meet_the_bound(trips):
    exact = {(r.x_index, r.y_index): r.value for r in cell_passenger_sum(trips, NYC).collect()}
    s = sum(exact.values())
    v20 = sorted(exact.values(), reverse=True)[19]
    got = approx.approx_busiest_cells(trips).collect()
    chosen = {(r.x_index, r.y_index): r.est_value for r in got}
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for k, v in exact.items():
        if v >= v20 + 0.001 * s:
            assert k in chosen
    for k, est in chosen.items():
        assert exact[k] >= v20 - 0.001 * s and abs(est - exact[k]) <= 0.001 * s


def test_sample_is_about_ten_percent(trips):
    full = {(r.x_index, r.y_index): r.n for r in load_factors(trips.withColumn("passenger_count", F.lit(1)), NYC, PICKUP).select("x_index", "y_index", F.col("value").alias("n")).collect()}
    m = sum(full.values())
    est = approx.sampled_load_estimate(trips, NYC, PICKUP, 0.1, seed=11).collect()
    total = sum(r.sampled_trips for r in est)
    assert abs(total - 0.1 * m) <= 4 * math.sqrt(0.09 * m) + 4
    assert all((r.x_index, r.y_index) in full and r.sampled_trips <= full[(r.x_index, r.y_index)] for r in est)


def test_flow_rank_equals_dense_power_iteration(spark):
    # A made-up flow graph with a dangling node and a self loop.
    edges = [((0, 0), (1, 0), 3), ((1, 0), (0, 0), 1), ((1, 0), (2, 0), 1), ((2, 0), (2, 0), 2), ((0, 0), (3, 0), 1)]
    df = spark.createDataFrame(
        [(a[0], a[1], b[0], b[1], 1, w) for a, b, w in edges],
        "from_x int, from_y int, to_x int, to_y int, trips long, passengers long",
    )
    got = {(r.x_index, r.y_index): r.score for r in graphs.flow_rank(df, tolerance=1e-14).collect()}
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for a, _, w in edges:
        out[a] += w
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n)
        d = sum(s[idx[v]] for v in nodes if out[v] == 0)
        new += 0.85 * d / n
        for a, b, w in edges:
            new[idx[b]] += 0.85 * s[idx[a]] * w / out[a]
        s = new
    for v in nodes:
        assert got[v] == pytest.approx(s[idx[v]], abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-10)


def test_hotspot_regions_equal_flood_fill(spark):
    cells = [(0, 0, 10), (0, 1, 12), (1, 1, 11), (3, 3, 10), (2, 2, 9), (5, 0, 20), (5, 1, 15), (6, 1, 10), (1, 0, 3)]
    load = spark.createDataFrame(cells, "x_index int, y_index int, value long")
    got = {(r.x_index, r.y_index): (r.region_x, r.region_y, r.region_cells, r.region_value) for r in graphs.hotspot_regions(load, 10).collect()}
    busy = {(x, y): v for x, y, v in cells if v >= 10}
    seen, want = set(), {}
    for start in sorted(busy):
        if start in seen:
            continue
        stack, comp = [start], []
        seen.add(start)
        while stack:
            c = stack.pop()
            comp.append(c)
            for dx, dy in ((1, 0), (-1, 0), (0, 1), (0, -1)):
                nb = (c[0] + dx, c[1] + dy)
                if nb in busy and nb not in seen:
                    seen.add(nb)
                    stack.append(nb)
        root = min(comp)
        for c in comp:
            want[c] = (root[0], root[1], len(comp), sum(busy[k] for k in comp))
    assert got == want


def test_forecast_beats_the_overall_mean_on_a_held_out_week(spark, trips):
    ends = counted_endpoints(trips, NYC).where(F.col("action") == "PICKUP")
    train = ends.where(F.col("event_time") < F.lit("2013-03-18 00:00:00").cast("timestamp_ntz"))
    test = ends.where(F.col("event_time").between(F.lit("2013-03-18 00:00:00").cast("timestamp_ntz"), F.lit("2013-03-24 23:59:59").cast("timestamp_ntz")))
    profile = fit_profile(train, "2013-01-01", "2013-03-17")
    pred = forecast(profile, "2013-03-18 00:00:00", 168)
    actual = test.groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour_start"), "x_index", "y_index").agg(F.sum(F.coalesce("passengers", F.lit(0))).alias("actual"))
    joined = pred.join(actual, ["hour_start", "x_index", "y_index"], "full").fillna(0, ["predicted_passengers", "actual"])
    model_err = joined.agg(F.sum(F.abs(F.col("predicted_passengers") - F.col("actual")))).first()[0]
    per_hour = actual.agg(F.sum("actual")).first()[0] / (168.0 * max(1, profile.select("x_index", "y_index").distinct().count()))
    cells = profile.select("x_index", "y_index").distinct()
    hours = pred.select("hour_start").distinct()
    base = cells.join(hours.hint("broadcast"), how="cross").withColumn("b", F.lit(per_hour))
    base_err = base.join(actual, ["hour_start", "x_index", "y_index"], "full").fillna(0, ["b", "actual"]).agg(F.sum(F.abs(F.col("b") - F.col("actual")))).first()[0]
    assert model_err < base_err


def test_mis_dated_trips_do_not_stretch_the_history(spark):
    """Made-up pickups: a thousand on each of fourteen days, and one dated eighteen years later."""
    from gridload.operators.forecast import ordinary_span

    days = [f"2013-01-{d:02d} 10:00:00" for d in range(1, 15) for _ in range(1_000)] + ["2031-05-01 00:00:00"]
    ends = spark.createDataFrame([(d,) for d in days], "t string").selectExpr("cast(t as timestamp_ntz) as event_time")
    assert [str(day) for day in ordinary_span(ends).first()] == ["2013-01-01", "2013-01-14"]


def test_no_pickups_give_no_demand_centres(spark, tmp_path):
    spark.createDataFrame([], RAW_TRIP_SCHEMA).write.parquet(f"{tmp_path}/trip_records.parquet")
    assert analytics.pickup_point_clusters(spark, str(tmp_path)).isEmpty()
