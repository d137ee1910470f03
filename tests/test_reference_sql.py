"""Every job with a DuckDB reference query returns exactly that query's rows."""

import pytest

from gridload.plans import analytics, core
from gridload.plans.reference_sql import REFERENCE_SQL
from tests.compare import duckdb_rows, spark_rows

JOBS = {
    "load_factors_pickup": core.pickup_load_factors,
    "load_factors_dropoff": core.dropoff_load_factors,
    "load_factors_both_pickup": core.pickup_load_factors_whole_trip,
    "load_factors_both_dropoff": core.dropoff_load_factors_whole_trip,
    "load_factors_clamped": core.clamped_pickup_load_factors,
    "load_factors_indexed": core.indexed_load_factors,
    "load_factor_records": core.load_factor_records,
    "load_factors_json": core.load_factors_json,
    "cell_contributions": core.cell_contributions,
    "cell_passenger_sum": core.cell_passenger_sum,
    "max_load": core.max_load,
    "dense_grid": core.dense_grid,
    "load_intensity": core.load_intensity,
    "heatmap_cells": core.heatmap_cells,
    "lenient_casts": core.lenient_casts,
    "epoch_seconds": core.trip_epoch_seconds,
    "grid_x_index": core.pickup_x_index,
    "grid_y_index": core.pickup_y_index,
    "sql_grid_functions": core.sql_grid_functions,
    "trips_prune_columns": core.trips_prune_columns,
    "endpoint_select": core.endpoint_select,
    "bbox_filter_endpoint": core.pickup_in_box,
    "bbox_filter_both": core.both_ends_in_box,
    "time_window_filter": core.pickup_in_window,
    "trips_indexed": core.trips_indexed,
    "busiest_cells": analytics.busiest_cells,
    "busiest_cells_per_day": analytics.busiest_cells_per_day,
    "hourly_cell_load": analytics.hourly_cell_load,
    "hour_of_week_profile": analytics.hour_of_week_profile,
    "cell_net_flow": analytics.cell_net_flow,
    "od_flow_matrix": analytics.od_flow_matrix,
    "top_od_pairs": analytics.top_od_pairs,
    "load_factor_time_series": analytics.load_factor_time_series,
    "reversed_trips": analytics.reversed_trips,
    "grid_block_rollup": analytics.grid_block_rollup,
    "trip_dedup": analytics.trip_dedup,
    "trip_quality_report": analytics.trip_quality_report,
    "grid_catalog_validation": analytics.grid_catalog_validation,
    "parse_time_point": analytics.parse_time_point,
    "request_validation": analytics.request_validation,
    "load_request_batch": analytics.load_request_batch,
    "load_factors_all_grids": analytics.load_factors_all_grids,
    "double_booked_cabs": analytics.double_booked_cabs,
    "space_time_hotspots": analytics.space_time_hotspots,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf001, name):
    got = spark_rows(JOBS[name](spark, sf001))
    want = duckdb_rows(sf001, REFERENCE_SQL[name])
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("name", ["load_factors_pickup", "request_validation", "trip_quality_report", "load_request_batch", "double_booked_cabs", "space_time_hotspots"])
def test_odd_tables_match_reference_sql(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert spark_rows(JOBS[name](spark, odd)) == duckdb_rows(odd, REFERENCE_SQL[name])
