"""agrolake: farm and freight event pipelines on Spark.

Raw landing batches of six event domains (swine, trucks, grain, cattle, farm
supplies, seed lots) go through bronze (validated rows), silver (typed, cleaned
rows) and gold (KPI tables). Every step is a DataFrame transform, so Catalyst
plans each query as a whole: filters reach the Parquet scan, unused columns are
pruned and aggregates run partially on the map side before any shuffle.

Layout:

* ``functions``  column expressions: strict measure/time parsing, text rules.
* ``operators``  reusable DataFrame operators: row rules, table checks, audits,
  latest-row-per-key, KPI aggregation specs, graph traversals.
* ``sources``    landing tables, batch layout, manifests, Parquet/CSV/JSON
  readers and idempotent batch sinks.
* ``plans``      the domain jobs: bronze, silver and gold per domain plus the
  cross-domain reports.
* ``streaming``  Structured Streaming variants of the batch jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
