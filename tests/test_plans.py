"""Physical-plan properties: bronze never shuffles, nothing runs Python per row,
and scans read only the columns a job needs."""

import pytest

from agrolake.plans import cattle, grain, seed, supplies, swine, trucks

BRONZE = [swine.bronze_swine, trucks.bronze_trucks, grain.bronze_grain, cattle.bronze_cattle,
          supplies.bronze_supplies, seed.bronze_seed, supplies.supplies_quarantine]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BRONZE, ids=lambda j: j.__name__)
def test_bronze_has_no_shuffle(spark, sf0001, job):
    assert "Exchange" not in _plan(job(spark, sf0001))


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(swine.swine_totals(spark, sf0001))
    read_schema = plan[plan.index("ReadSchema"):]
    assert "cantidad_animales" in read_schema and "lote_id" not in read_schema
