"""Domain jobs: bronze, silver and gold per domain, plus cross-domain reports.

Every job here is a function of (spark, tables_dir) returning a DataFrame over
the landing tables in ``tables_dir``, built from the DataFrame-level transforms
of the same module. Nothing is collected; the caller decides where results go.
"""
