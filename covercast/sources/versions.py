"""Versioned output with atomic overwrites and appends that never delete existing data.

Each write goes to its own folder, ``<root>/<version>-<attempt>``, and is committed by writing its manifest.
Readers ignore uncommitted folders left by failed jobs, and a job can safely read the version it is replacing.
If a version has multiple committed attempts, only one is used. Each root supports a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from covercast.sources.storage import exists, list_names, read_json, write_json

MANIFEST = "_manifest.json"
BUNDLES = "_bundles"


@dataclass
class PendingVersion:
    """An uncommitted version: its output folder and the manifest to write on commit."""

    folder: str
    manifest: dict[str, Any] = field(default_factory=dict)


def versions(spark: SparkSession, root: str, since: int = 0) -> dict[int, str]:
    """Map committed version numbers from ``since`` onward to their folders, in ascending order."""
    attempts = _list_attempts(spark, root).items()
    committed = {
        number: _latest_complete_attempt(spark, folders)
        for number, folders in attempts
        if number >= since
    }
    return {number: folder for number, folder in committed.items() if folder}


def has_version(spark: SparkSession, root: str) -> bool:
    """Return whether any version has been committed."""
    return any(
        _latest_complete_attempt(spark, folders)
        for folders in _list_attempts(spark, root).values()
    )


def latest_version(spark: SparkSession, root: str) -> str:
    """Return the folder of the latest committed version."""
    for folders in reversed(_list_attempts(spark, root).values()):
        if folder := _latest_complete_attempt(spark, folders):
            return folder
    raise FileNotFoundError(f"nothing has been stored at {root}")


def read_manifest(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the metadata in a version's manifest."""
    return read_json(spark, f"{folder}/{MANIFEST}")


@contextmanager
def new_version(
    spark: SparkSession, root: str, number: int | None = None
) -> Iterator[PendingVersion]:
    """Yield a pending version and commit it if the block succeeds. ``number`` defaults to the next version."""
    if number is None:
        number = max(versions(spark, root), default=-1) + 1
    pending = PendingVersion(f"{root}/{number:010d}-{uuid.uuid4().hex[:12]}")
    yield pending
    write_json(spark, f"{pending.folder}/{MANIFEST}", pending.manifest)


def write_table(
    df: DataFrame,
    root: str,
    number: int | None = None,
    partition_by: Sequence[str] = (),
    notes: Callable[[], dict[str, Any]] = dict,
) -> DataFrame:
    """Write the DataFrame as a new Parquet version of the table at ``root``, and return the stored data.

    ``notes`` is called after the data is written and returns extra metadata for the version's manifest.
    """
    with new_version(df.sparkSession, root, number) as pending:
        df.write.partitionBy(*partition_by).parquet(pending.folder)
        pending.manifest.update(notes(), schema=df.schema.jsonValue())
    return df.sparkSession.read.schema(df.schema).parquet(pending.folder)


def write_version_if_absent(df: DataFrame, root: str, number: int) -> None:
    """Write the DataFrame as the given version unless it is already committed, making replays idempotent."""
    if number not in versions(df.sparkSession, root, since=number):
        write_table(df, root, number)


def create_table_if_not_exists(
    spark: SparkSession, root: str, schema: StructType
) -> None:
    """Create an empty version 0 if the table does not exist, so it can be read before any data arrives."""
    if not has_version(spark, root):
        with new_version(spark, root, 0) as pending:
            pending.manifest["schema"] = schema.jsonValue()


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version of a table whose versions are full snapshots."""
    return read_versions(spark, [latest_version(spark, root)])


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    """Read an append-only table from its compacted bundles and any uncompacted batches."""
    bundles, batches = _list_bundles_and_batches(spark, root)
    if not batches:
        raise FileNotFoundError(f"nothing has been stored at {root}")
    return read_versions(spark, [*bundles.values(), *batches.values()])


def compact_appended(spark: SparkSession, root: str) -> list[str]:
    """Compact the batches appended since the last compaction into one bundle of large files.

    Returns the folders that subsequent readers no longer need. The latest batch is excluded because a restarted
    stream may replay it, so compaction is safe while the stream is running. Each row is compacted at most once.
    """
    bundles, batches = _list_bundles_and_batches(spark, root)
    batches_to_compact = list(batches)[:-1]
    if len(batches_to_compact) < 2:
        return []
    folders = [batches[number] for number in batches_to_compact]
    df = read_versions(spark, folders).hint("rebalance")
    write_table(
        df,
        f"{root}/{BUNDLES}",
        len(bundles),
        notes=lambda: {"last_batch": batches_to_compact[-1]},
    )
    return folders


def read_versions(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the given versions of a table using the schema of the last one."""
    schema = StructType.fromJson(read_manifest(spark, folders[-1])["schema"])
    return spark.read.schema(schema).parquet(*folders)


def _list_bundles_and_batches(
    spark: SparkSession, root: str
) -> tuple[dict[int, str], dict[int, str]]:
    """List the compacted bundles and uncompacted batches of an append-only table."""
    bundles = _list_appended_versions(spark, f"{root}/{BUNDLES}")
    since = (
        read_manifest(spark, bundles[max(bundles)])["last_batch"] + 1 if bundles else 0
    )
    return bundles, _list_appended_versions(spark, root, since)


def _list_appended_versions(
    spark: SparkSession, root: str, since: int = 0
) -> dict[int, str]:
    """List committed versions like ``versions``, assuming each was committed before the next was started.

    A version with one attempt and a successor needs no manifest check, so a single listing resolves most versions.
    """
    attempts = _list_attempts(spark, root)
    committed = {
        number: (
            folders[0]
            if len(folders) == 1 and number + 1 in attempts
            else _latest_complete_attempt(spark, folders)
        )
        for number, folders in attempts.items()
        if number >= since
    }
    return {number: folder for number, folder in committed.items() if folder}


def _list_attempts(spark: SparkSession, root: str) -> dict[int, list[str]]:
    attempts = defaultdict(list)
    for name in list_names(spark, root):
        number = name.partition("-")[0]
        if number.isdecimal():
            attempts[int(number)].append(f"{root}/{name}")
    return dict(attempts)


def _latest_complete_attempt(spark: SparkSession, folders: Sequence[str]) -> str | None:
    return next(
        (
            folder
            for folder in reversed(folders)
            if exists(spark, f"{folder}/{MANIFEST}")
        ),
        None,
    )
