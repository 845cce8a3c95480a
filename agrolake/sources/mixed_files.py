"""CSV batches whose files differ in their columns: other orders, missing columns, new ones.

Spark takes one header for a whole read, so other files would shift their values. Here the
files are grouped by their header first, and each group is read under its own names.
"""

from __future__ import annotations

import csv
import logging
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.session import in_parallel
from agrolake.sources.storage import data_files, first_line

log = logging.getLogger(__name__)


def file_headers(spark: SparkSession, folders: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """The column names of every CSV file in the folders. Files without a header line are left out."""
    files = [f for found in in_parallel([lambda d=d: data_files(spark, d) for d in folders], 16) for f in found]
    lines = in_parallel([lambda f=f: first_line(spark, f) for f in files], 16)
    return {f: tuple(next(csv.reader([line]))) for f, line in zip(files, lines) if line}


def changed_columns(headers: dict[str, tuple[str, ...]], expected: Sequence[str]) -> dict[str, tuple[list[str], list[str]]]:
    """(missing, new) columns of each file that has any."""
    changes = {f: ([c for c in expected if c not in h], [c for c in h if c not in expected]) for f, h in headers.items()}
    return {f: change for f, change in changes.items() if any(change)}


def read_by_header(spark: SparkSession, root: str, headers: dict[str, tuple[str, ...]], columns: Sequence[str],
                   options: dict[str, str]) -> DataFrame:
    """All files as text under ``columns`` and ``date``, the batch folder's; columns that a file lacks are NULL.

    A value belongs to the column that its file's header names. There is one read for each
    different header, however many files share it.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in headers.items():
        groups.setdefault(header, []).append(file)
    every = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in [*columns, "date"]))
    for header, files in sorted(groups.items()):
        schema = ", ".join(f"`{c}` string" for c in [*header, "date"])
        part = spark.read.schema(schema).options(**options).option("basePath", root).csv(sorted(files))
        every = every.unionByName(part.select(*[c for c in columns if c in header], "date"), allowMissingColumns=True)
    return every
