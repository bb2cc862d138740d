"""Load delivered CSV files exactly once, into a full archive or into the current tables.

Both modes keep an ``audit`` of every file seen and a ``quarantine`` of rejected records, each with
one partition per load. The audit is written last and commits the load. After an interruption, the
next run finds the same files pending and overwrites the same partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.keys import CONTEST_KEY
from hustings.operators import inbox
from hustings.operators.skew import filter_by_keys
from hustings.publishing.versioned import VersionedTable
from hustings.sources import folders
from hustings.sources.schemas import FILE_SCHEMAS
from hustings.sources.tables import is_write_complete, run_concurrently, write_table

_AUDIT_SCHEMA = (
    "file_id bigint, contest_id bigint, kind string, status string, "
    "n_loaded bigint, n_rejected bigint, load int"
)


def _load_partition_path(table: str, load_number: int) -> str:
    return folders.numbered(f"{table}/load=", load_number)


def _next_load_number(spark: SparkSession, folder: str) -> int:
    """Return the last committed load number plus one, or 0 if there is none."""
    for load_number in folders.iter_folder_numbers_desc(spark, f"{folder}/audit/load="):
        if is_write_complete(spark, folder, _load_partition_path("audit", load_number)):
            return load_number + 1
    return 0


def read_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Read the audit records of all committed loads, one row per file."""
    audit = spark.read.schema(_AUDIT_SCHEMA).parquet(f"{folder}/audit")
    return audit.filter(F.col("load") < _next_load_number(spark, folder)).drop("load")


class _LoadBatch:
    """A batch of files not yet in any committed load, inspected and ready to be written.

    ``history`` combines the batch's audit records with earlier ones for the same contests.
    """

    def __init__(self, files: DataFrame, folder: str):
        self.spark = files.sparkSession
        self.folder = folder
        self.number = _next_load_number(self.spark, folder)
        prior_audit = self._earlier_audit(files) if self.number else None
        self.files = (
            files
            if prior_audit is None
            else files.join(prior_audit, "file_id", "left_anti")
        )
        self.inspected = folders.materialize(inbox.inspect_files(self.files))
        self.audit = self.inspected.select(*inbox.AUDIT_COLUMNS)
        self.history = (
            self.audit if prior_audit is None else self.audit.unionByName(prior_audit)
        )

    def _earlier_audit(self, files: DataFrame) -> DataFrame:
        audit = read_audit(self.spark, self.folder)
        return folders.materialize(
            filter_by_keys(audit, files.select(*CONTEST_KEY), ["file_id"])
        )

    def is_needed(self) -> bool:
        """Return True if files are pending or this is the first load, which creates the tables."""
        return self.number == 0 or not self.inspected.isEmpty()

    def append(self, df: DataFrame, table: str) -> None:
        """Write this load's partition of a table."""
        write_table(df, self.folder, _load_partition_path(table, self.number))

    def run(self, steps: Sequence[Callable[[], None]]) -> None:
        """Run the steps and write the quarantine, then commit the load by writing its audit."""
        write_quarantine = partial(
            self.append, inbox.get_rejected_records(self.inspected), "quarantine"
        )
        run_concurrently(self.spark, [*steps, write_quarantine])
        self.append(self.audit, "audit")


def archive_files(files: DataFrame, folder: str) -> None:
    """Append every version of every new file to the typed table of its kind."""
    batch = _LoadBatch(files, folder)

    def archive(kind: str) -> None:
        batch.append(inbox.parse_accepted_records(batch.files, kind), kind)

    if batch.is_needed():
        batch.run([partial(archive, kind) for kind in FILE_SCHEMAS])


def current_table(spark: SparkSession, folder: str, kind: str) -> VersionedTable:
    """Return the table where ``publish_files`` stores the latest data for a file kind."""
    return VersionedTable(
        spark, f"{folder}/{kind}", CONTEST_KEY, spread_by=["record_no"]
    )


def publish_files(
    files: DataFrame, folder: str, kinds: Sequence[str] = (*FILE_SCHEMAS,)
) -> None:
    """Overwrite each contest's rows in each kind's table with its latest file of that kind.

    Other contests are unchanged, and a late-arriving older version overwrites nothing.
    """
    batch = _LoadBatch(files.filter(F.col("kind").isin(*kinds)), folder)
    if not batch.is_needed():
        return
    latest_files = inbox.get_latest_files(batch.history).join(
        batch.audit, "file_id", "left_semi"
    )
    latest_files = folders.materialize(latest_files)

    def publish(kind: str) -> None:
        latest_for_kind = latest_files.filter(F.col("kind") == kind)
        table = current_table(batch.spark, folder, kind)
        if not (table.exists() and latest_for_kind.isEmpty()):
            files_to_publish = batch.files.join(latest_for_kind, "file_id", "left_semi")
            table.replace(
                inbox.parse_accepted_records(files_to_publish, kind),
                keys=latest_for_kind,
            )

    batch.run([partial(publish, kind) for kind in kinds])
