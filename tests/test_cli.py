import os
import uuid

from agrolake import cli
from agrolake.plans import grain
from tests.sqlcheck import rows_of_spark


def test_cli_lands_runs_and_queries(spark, sf001, scratch, capsys):
    base = os.path.join(scratch, "cli-" + uuid.uuid4().hex)
    assert cli.main(["--base", base, "land", "cereales", "--tables", sf001]) == 0
    assert cli.main(["--base", base, "run", "cereales", "2026-08-31"]) == 0
    out = os.path.join(base, "cube")
    assert cli.main(["--base", base, "query", "grain_cube", "--tables", sf001, "--out", out]) == 0
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(grain.grain_cube(spark, sf001))
    gold = os.path.join(base, "gold", "cereales", "date=2026-08-31")
    assert sorted(os.listdir(gold)) == ["por_cereal", "por_movimiento", "resumen_general"]
    assert '"valid_rows"' in capsys.readouterr().out
