"""Plan shape of the core query: one shuffle, no Python, filters and pruning at the scan."""

import contextlib
import io

import tempfile

from gridload.model import NYC, DEFAULT_REQUEST
from gridload.operators.load import load_factors
from gridload.sinks.tables import write_typed_trips
from gridload.sources.trips import read_trip_records, typed_trips


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_on_typed_table_pushes_filters_and_prunes(spark, sf0001):
    path = tempfile.mkdtemp(prefix="typed-") + "/trips"
    write_typed_trips(read_trip_records(spark, sf0001), path)
    trips = spark.read.parquet(path)
    plan = _plan(load_factors(trips, NYC, DEFAULT_REQUEST))
    assert plan.count("Exchange (") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(pickup_datetime), IsNotNull(pickup_longitude), IsNotNull(pickup_latitude)" in plan
    assert "GreaterThanOrEqual(pickup_datetime" in plan and "LessThanOrEqual(pickup_longitude" in plan
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("medallion", "dropoff_datetime", "trip_distance", "vendor_id"):
        assert unused not in read_schema


def test_flagship_on_raw_text_reads_four_columns(spark, sf0001):
    plan = _plan(load_factors(typed_trips(read_trip_records(spark, sf0001)), NYC, DEFAULT_REQUEST))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert read_schema.count(":string") == 4
    assert plan.count("Exchange (") == 1
