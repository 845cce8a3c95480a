import pytest

from agrolake.plans import swine
from tests.sqlcheck import assert_same, duck

CASES = [
    (swine.bronze_swine, swine.BRONZE_SWINE_SQL),
    (swine.silver_swine, swine.SILVER_SWINE_SQL),
    (swine.swine_totals, swine.SWINE_TOTALS_SQL),
    (swine.swine_by_event, swine.SWINE_BY_EVENT_SQL),
    (swine.swine_by_farm, swine.SWINE_BY_FARM_SQL),
    (swine.swine_farm_averages, swine.SWINE_FARM_AVERAGES_SQL),
    (swine.swine_feed_conversion, swine.SWINE_FEED_CONVERSION_SQL),
    (swine.swine_mortality, swine.SWINE_MORTALITY_SQL),
    (swine.swine_cycle_by_lot, swine.SWINE_CYCLE_BY_LOT_SQL),
    (swine.swine_cycle_summary, swine.SWINE_CYCLE_SUMMARY_SQL),
    (swine.swine_cycle_history, swine.SWINE_CYCLE_HISTORY_SQL),
    (swine.swine_liveweight_by_farm, swine.SWINE_LIVEWEIGHT_BY_FARM_SQL),
    (swine.swine_lot_stage_completeness, swine.SWINE_LOT_STAGE_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck(tables), sql)
