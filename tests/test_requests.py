"""Request batches with extreme windows and points; all rows are made up."""

import json

from pyspark.sql import functions as F

from gridload.functions.parsing import truncated
from gridload.operators import graphs
from gridload.operators.graphs import flow_rank, hotspot_regions
from gridload.operators.requests import answer_requests, load_factors_all_grids, request_documents
from gridload.operators.windowsums import LISTED, NO_CELL, lists_by_cell, window_sums, window_sums_of_lists

import pytest

TRIPS = [("2013-01-04 12:00:00", -73.97, 2), ("2013-02-20 08:00:00", -73.97, 3), ("2013-01-04 12:00:30", 1e10, 5)]


@pytest.fixture
def tables(spark):
    trips = spark.createDataFrame(TRIPS, "t string, lon double, p long").select(
        F.col("t").cast("timestamp_ntz").alias("pickup_datetime"),
        F.lit(None).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("p").alias("passenger_count"),
        F.col("lon").alias("pickup_longitude"),
        F.lit(40.76).alias("pickup_latitude"),
        F.lit(None).cast("double").alias("dropoff_longitude"),
        F.lit(None).cast("double").alias("dropoff_latitude"),
    )
    grids = spark.createDataFrame([("city", -74.0, -73.0, 40.0, 41.0, 10, 10, "")], "grid_name string, min_lon double, max_lon double, min_lat double, max_lat double, cells_x int, cells_y int, note string")
    windows = [(1, 60), (2, 10**7), (3, 10**13), (4, 9 * 10**18), (5, 0), (6, -1)]
    requests = spark.createDataFrame(windows, "request_id long, window_in_sec long").select(
        "request_id", F.lit("2013-01-01").cast("timestamp_ntz").alias("requested_at"), F.lit("PICKUP").alias("action"),
        F.lit(None).cast("string").alias("time_text"), F.lit(1357300800).cast("long").alias("time_sec"), "window_in_sec", F.lit("city").alias("grid_name"),
    )
    return trips, requests, grids


def test_windows_of_any_width(tables):
    trips, requests, grids = tables
    answers = {r.request_id: r.value for r in answer_requests(trips, requests, grids).collect()}
    assert answers == {1: 2, 2: 5, 3: 5, 4: 5, 5: 2}
    found = {r.request_id: r for r in request_documents(trips, requests, grids).collect()}
    assert json.loads(found[2].document) and found[2].error is None
    assert found[6].document is None and found[6].error == "window"
    assert [r.value for r in load_factors_all_grids(trips, grids, 1357300800, 60).collect()] == [2]


def test_hours_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.createDataFrame([("2013-03-10 02:30:00",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert str(times.select(truncated("t", 3600)).first()[0]) == "2013-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unfinished_graph_results_are_errors(spark):
    row = spark.createDataFrame([(i, 0, 20) for i in range(9)], "x_index int, y_index int, value long")
    with pytest.raises(RuntimeError):
        hotspot_regions(row, 10, max_iterations=1)
    flows = spark.createDataFrame([(0, 0, 1, 0, 5), (1, 0, 2, 0, 3), (2, 0, 0, 0, 1), (0, 0, 2, 0, 9)], "from_x int, from_y int, to_x int, to_y int, passengers long")
    with pytest.raises(RuntimeError):
        flow_rank(flows, max_iterations=5)


def test_rounds_do_not_lengthen_the_size_estimate(spark):
    row = spark.createDataFrame([(i, 0, 20) for i in range(60)], "x_index int, y_index int, value long")
    regions = hotspot_regions(row, 10)
    assert regions._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**500
    assert {(r.region_x, r.region_cells, r.region_value) for r in regions.collect()} == {(0, 60, 1200)}


def test_trip_ends_are_placed_once_however_many_requests_count_them(tables):
    trips, requests, grids = tables
    many = requests.where("request_id = 2").drop("request_id").crossJoin(requests.sparkSession.range(500).withColumnRenamed("id", "request_id"))
    answers = answer_requests(trips, many, grids)
    assert {(r.value, r.n) for r in answers.groupBy("value").agg(F.count("*").alias("n")).collect()} == {(5, 500)}
    assert placed_once(answers)


def placed_once(answers):
    """Whether trip ends meet the span of a map's requests, and no single request."""
    joined = [line for line in answers._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line and "second" in line]
    return bool(joined) and all("first" in line and "lo#" not in line for line in joined)


def test_documents_are_made_from_trip_ends_placed_once(tables):
    assert placed_once(request_documents(*tables))


def test_windows_over_several_batches():
    # Made-up amounts of one cell in batches of two, and of a cell that no window holds.
    import pyarrow as pa

    rows = [(1, 0, NO_CELL, 5, 7, 41), (1, 0, NO_CELL, 0, 9, 42), (1, 0, 3, 4, 0, 1), (1, 0, 3, 5, 0, 2), (1, 0, 3, 5, 0, 4), (1, 0, 3, 7, 0, 8), (1, 0, 3, 8, 0, 16), (1, 0, 4, 10, 0, 32), (2, 0, 4, 5, 0, 64)]
    rows.insert(8, (2, 0, NO_CELL, 5, 5, 43))
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i : i + 2])], list("abcdef")) for i in range(0, len(rows), 2)]
    found = [tuple(row.values()) for batch in window_sums(batches) for row in batch.to_pylist()]
    assert sorted(found) == [(41, 3, 14), (42, 3, 31), (43, 4, 64)]


def test_trip_ends_are_sent_as_lists_by_cell(tables):
    plan = request_documents(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("window_sums_of_lists") < plan.index("RepartitionByExpression") < plan.index("lists_by_cell(")


def test_lists_hold_every_amount_in_any_order_of_time():
    # Made-up passengers of two maps, latest first, and more of one cell than a list holds.
    import pyarrow as pa

    many = LISTED + 100
    columns = [[1] * many + [2, 1, 2], [3] * many + [3, 4, 3], [*range(many, 0, -1), 7, 8, 5], [1] * many + [10, 20, 30]]
    rows = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32(), *[pa.int64()] * 3])], ["map", "cell", "second", "amount"])
    lists = [row for batch in lists_by_cell([rows[:50], rows[:0], rows[50:]]) for row in batch.to_pylist()]
    assert len(lists) <= 5 and sum(len(row["amount"]) for row in lists) == many + 3
    told = [(m, 0, NO_CELL, [lo], hi, [request]) for m, lo, hi, request in [(1, 5, 8, 41), (1, 0, many, 42), (2, 6, 7, 43), (2, 8, 9, 44)]]
    sent = sorted(told + [(row["map"], 0, row["cell"], row["second"], 0, row["amount"]) for row in lists], key=lambda row: row[:3])
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*sent[i : i + 2])], list("abcdef")) for i in range(0, len(sent), 2)]
    found = [tuple(row.values()) for batch in window_sums_of_lists(batches) for row in batch.to_pylist()]
    assert sorted(found) == [(41, 3, 4), (41, 4, 20), (42, 3, many), (42, 4, 20), (43, 3, 10)]


def test_flows_stay_where_they_are_in_every_round(spark, monkeypatch):
    plans, cut = [], graphs.cut
    monkeypatch.setattr(graphs, "cut", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or cut(rows))
    flows = [(0, 0, 1, 0, 5), (1, 0, 0, 0, 3)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        scores = flow_rank(spark.createDataFrame(flows, "from_x int, from_y int, to_x int, to_y int, passengers long"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [round(r.score, 9) for r in scores.collect()] == [0.5, 0.5]
    rounds = [plan for plan in plans if "inflow" in plan]
    assert rounds and all("BroadcastHashJoin" in plan for plan in rounds)
