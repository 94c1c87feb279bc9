"""Shared work folders and session settings.

Intermediate tables (parsed trips, staged report files) are written under the
cluster's shared checkpoint folder, read from the session: ``spark.checkpoint.dir``
or the SparkContext's checkpoint directory.  Each use takes a fresh, uniquely
named subfolder.  Scratch folders a job only needs while it runs are removed
when it ends; folders that hold a result the caller reads later stay.  Nothing
else is ever removed.  Writing intermediates to the shared folder cuts
lineage, so a lost executor never forces a re-parse of the raw input.

File operations (listing, renaming a finished file into place, removing a
folder this run made) go through Hadoop's ``FileSystem`` and ``FileContext``
reached via the session's JVM gateway: PySpark has no public file-system API,
and the Hadoop classes work the same on local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from collections.abc import Iterator

from pyspark.sql import SparkSession

UTC = "UTC"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint folder (not yet created)."""
    return f"{checkpoint_root(spark)}/ridewatch-{purpose}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``; call only on folders made by this run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


@contextmanager
def scratch_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh work folder that is removed when the block ends (success or failure)."""
    path = new_work_dir(spark, purpose)
    try:
        yield path
    finally:
        remove_own_dir(spark, path)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files directly inside ``folder`` (names not starting with '_' or '.')."""
    fs, p = _fs(spark, folder)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(status.getPath().toString())
    return sorted(out)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Folders directly inside ``folder`` (names not starting with '_' or '.')."""
    fs, p = _fs(spark, folder)
    found = (status.getPath() for status in fs.listStatus(p) if status.isDirectory())
    return sorted(path.toString() for path in found if not path.getName().startswith(("_", ".")))


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file of this run to a new path, making its folder."""
    fs, p = _fs(spark, source)
    _, new = _fs(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(p, new):
        raise RuntimeError(f"could not move {source} to {target}")


def publish_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` onto ``target`` in one rename, replacing an earlier ``target``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    parent = dst.getParent()
    if not fc.util().exists(parent):
        fc.mkdir(parent, jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault(), True)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = overwrite
    fc.rename(src, dst, options)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, so collected timestamps print as stored."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def write_single_file(df, target: str, fmt: str = "parquet") -> str:
    """Write ``df`` as exactly one file at ``target``.

    The file is written by one task into a hidden staging folder next to
    ``target`` (file sources skip names starting with '_'), then moved into place
    in one rename, so a folder watched by a stream never shows a partial file.
    """
    spark = df.sparkSession
    parent, name = target.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        df.coalesce(1).write.format(fmt).save(staging)
        parts = list_files(spark, staging)
        if len(parts) != 1:
            raise RuntimeError(f"expected one file in {staging}, found {len(parts)}")
        publish_file(spark, parts[0], f"{parent}/{name}")
        return f"{parent}/{name}"
    finally:
        remove_own_dir(spark, staging)
