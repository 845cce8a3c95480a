"""Batch manifests.

A landed batch folder holds its data files and ``_manifest.json``, written after
the data so a reader that finds the manifest knows the data is complete. Spark's
file listing skips names that start with ``_`` (except ``_metadata*`` and
``_common_metadata*``, which it keeps for Parquet summaries, hence not that
name), so the manifest never mixes into the rows; it is read and written as a
plain file through the Hadoop FileSystem API.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from agrolake.sources.storage import path_exists, read_text, write_text

MANIFEST_NAME = "_manifest.json"
# Keys every manifest must carry, and the formats the readers accept.
REQUIRED_KEYS = ("domain", "execution_date", "rows", "format", "schema_version")
READABLE_FORMATS = ("csv", "json")


class ManifestError(ValueError):
    """A batch's manifest is missing or does not allow the batch to be read."""


def manifest_path(batch_dir: str) -> str:
    return f"{batch_dir.rstrip('/')}/{MANIFEST_NAME}"


def write_manifest(spark: SparkSession, batch_dir: str, manifest: dict) -> None:
    write_text(spark, manifest_path(batch_dir), json.dumps(manifest, indent=2, ensure_ascii=False))


def read_manifest(spark: SparkSession, batch_dir: str) -> dict:
    path = manifest_path(batch_dir)
    if not path_exists(spark, path):
        raise ManifestError(f"no manifest at {path}")
    try:
        return json.loads(read_text(spark, path))
    except json.JSONDecodeError as exc:
        raise ManifestError(f"unreadable manifest at {path}: {exc}") from exc


def validate_manifest(manifest: dict, formats=READABLE_FORMATS) -> dict:
    """Raise ManifestError unless every required key is present and the format is accepted."""
    missing = [k for k in REQUIRED_KEYS if manifest.get(k) is None]
    if missing:
        raise ManifestError(f"manifest lacks {missing}")
    if manifest["format"] not in formats:
        raise ManifestError(f"format {manifest['format']!r} is not one of {list(formats)}")
    return manifest
