import math

import pytest

from agrolake.plans import trucks
from tests.sqlcheck import assert_same, duck, rows_of_sql

CASES = [
    (trucks.bronze_trucks, trucks.BRONZE_TRUCKS_SQL),
    (trucks.silver_trucks, trucks.SILVER_TRUCKS_SQL),
    (trucks.trucks_totals, trucks.TRUCKS_TOTALS_SQL),
    (trucks.trucks_by_event, trucks.TRUCKS_BY_EVENT_SQL),
    (trucks.trucks_trip_summary, trucks.TRUCKS_TRIP_SUMMARY_SQL),
    (trucks.trucks_by_plate, trucks.TRUCKS_BY_PLATE_SQL),
    (trucks.trucks_load_mismatch, trucks.TRUCKS_LOAD_MISMATCH_SQL),
    (trucks.trucks_route_matrix, trucks.TRUCKS_ROUTE_MATRIX_SQL),
    (trucks.trucks_merged_history, trucks.TRUCKS_MERGED_HISTORY_SQL),
    (trucks.trucks_fleet_utilization, trucks.TRUCKS_FLEET_UTILIZATION_SQL),
    (trucks.trucks_incomplete_trips, trucks.TRUCKS_INCOMPLETE_TRIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_silver_dedup_is_idempotent(spark, sf001):
    once = trucks.silver_trucks(spark, sf001)
    twice = trucks.silver_rows(once.drop("event_ts"))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_merge_ignores_batch_repeats(spark, sf001):
    silver = trucks.silver_trucks(spark, sf001)
    once = trucks.merged_history_rows(silver)
    again = trucks.merged_history_rows(silver.unionByName(silver))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_duration_quantiles_within_rank_tolerance(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r["origen"]: r for r in trucks.approx_trip_duration_quantiles(spark, tables).collect()}
    rows = rows_of_sql(duck(tables), trucks.TRUCKS_TRIP_SUMMARY_SQL)
    groups: dict = {}
    for r in rows:
        if r[6] is not None:
            groups.setdefault(r[2], []).append(r[6])
    assert set(got) == set(groups)
    for origin, values in groups.items():
        values.sort()
        n = len(values)
        assert got[origin]["n"] == n
        for q, field in ((0.5, "p50"), (0.95, "p95")):
            exact_rank = math.ceil(q * n)
            value = got[origin][field]
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) <= 1e-6 * max(1.0, abs(v))]
            assert ranks, (origin, field, value)
            assert min(abs(r - exact_rank) for r in ranks) <= max(0.01 * n, 1)
