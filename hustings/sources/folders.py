"""File system helpers for shared storage, and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import time
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOG = logging.getLogger(__name__)

_DIGITS = 10


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hustings-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if set, or a unique path for the job under the checkpoint folder."""
    folder = (
        output_dir
        or f"{get_checkpoint_folder(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
    )
    _LOG.info("%s writes to %s", job, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it can be reused without recomputation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(df.sparkSession))
    return df.checkpoint()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder under the checkpoint folder, and delete it on exit.

    Its tables must be read before the block ends. The library deletes nothing else.
    """
    folder = resolve_output_folder(spark, None, "scratch")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder, creating the target's parent if needed."""
    (fs, source), (_, destination) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"could not move {path} to {target}")


@contextmanager
def staging(spark: SparkSession, folder: str, names: Collection[str]) -> Iterator[str]:
    """Yield a staging folder for the outputs ``names``, and move them to ``folder`` on success.

    Existing outputs stay in place until all new ones are written, so a failed write leaves them
    intact. They then move to ``_superseded``, which Parquet readers skip; retention is up to the
    storage owner. If none of the outputs exist yet, ``folder`` itself is yielded.
    """
    existing_names = [name for name in names if exists(spark, f"{folder}/{name}")]
    if not existing_names:
        yield folder
        return
    write_id = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    staging_dir = f"{folder}/_staging/{write_id}"
    yield staging_dir
    for name in names:
        if name in existing_names:
            move(spark, f"{folder}/{name}", f"{folder}/_superseded/{write_id}-{name}")
        move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's files and subfolders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def numbered(prefix: str, number: int) -> str:
    """Append a zero-padded number to ``prefix`` so that folder names sort in numeric order."""
    return f"{prefix}{number:0{_DIGITS}d}"


def iter_folder_numbers_desc(spark: SparkSession, prefix: str) -> Iterator[int]:
    """Lazily yield the numbers of existing ``numbered`` folders in descending order."""
    fs, pattern = _get_filesystem_and_path(spark, prefix + "[0-9]" * _DIGITS)
    sorted_statuses = fs.globStatus(pattern) or []
    for index in reversed(range(len(sorted_statuses))):
        yield int(sorted_statuses[index].getPath().getName()[-_DIGITS:])


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()
