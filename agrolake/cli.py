"""Command line for scheduled runs (``spark-submit agrolake/cli.py ...`` or ``python -m agrolake.cli``).

    land    <domain> --tables DIR [--producer NAME] [--format csv|json]
    bronze  <domain> <date>        silver <domain> <date>        gold <domain> <date>
    run     <domain> <date>        backfill <domain> <date> [<date> ...]
    generic <domain> <date> --target DIR
    query   <name> --tables DIR --out DIR

Layer roots come from RAW_BASE, BRONZE_BASE, SILVER_BASE and GOLD_BASE, or sit
under ``--base``. Dates and domains are validated before any path is built.
"""

from __future__ import annotations

import argparse
import json
import sys

from agrolake.plans import (
    batch_runs, cattle, grain, models, pipeline, reports, seed, stream_runs, supplies, swine, trucks, vet,
)
from agrolake.session import build_session
from agrolake.sources.landing import read_landing
from agrolake.sources.storage import Layout

_JOB_MODULES = (swine, trucks, grain, cattle, supplies, seed, vet, reports, batch_runs, stream_runs, models)


def find_query(name: str):
    """The job function called ``name`` in the plan modules."""
    for module in _JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="agrolake")
    parser.add_argument("--base", default="lake", help="folder holding raw/bronze/silver/gold")
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land")
    land.add_argument("domain")
    land.add_argument("--tables", required=True)
    land.add_argument("--producer", default="agrolake-cli")
    land.add_argument("--format", default="csv")
    for name in ("bronze", "silver", "gold", "run"):
        p = sub.add_parser(name)
        p.add_argument("domain")
        p.add_argument("date")
    backfill = sub.add_parser("backfill")
    backfill.add_argument("domain")
    backfill.add_argument("dates", nargs="+")
    generic = sub.add_parser("generic")
    generic.add_argument("domain")
    generic.add_argument("date")
    generic.add_argument("--target", required=True)
    query = sub.add_parser("query")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    layout = Layout.from_env(args.base)
    if args.command == "land":
        result = [r.asDict() for r in pipeline.land_raw_batches(
            read_landing(spark, args.tables, args.domain), layout, args.domain, args.producer, args.format
        ).collect()]
    elif args.command == "bronze":
        result = pipeline.run_bronze(spark, layout, args.domain, args.date)
    elif args.command == "silver":
        result = pipeline.run_silver(spark, layout, args.domain, args.date)
    elif args.command == "gold":
        result = pipeline.run_gold(spark, layout, args.domain, args.date)
    elif args.command == "run":
        result = pipeline.run_domain(spark, layout, args.domain, args.date)
    elif args.command == "backfill":
        result = pipeline.backfill(spark, layout, args.domain, args.dates)
    elif args.command == "generic":
        result = pipeline.ingest_generic(spark, layout, args.domain, args.date, args.target)
    else:
        find_query(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
        result = {"written": args.out}
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
