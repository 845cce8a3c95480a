"""Jobs whose meaning spans batches, at the scale with several landed batches."""

import pytest

from agrolake.plans import  seed


def test_redelivered_seed_rows_count_again_in_history_but_once_in_dedup(spark, sf01):
    total = seed.seed_totals(spark, sf01).first()["eventos_totales"]
    dedup = sum(r["eventos"] for r in seed.seed_totals_dedup(spark, sf01).collect())
    assert dedup < total
