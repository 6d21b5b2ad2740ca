"""Where jobs keep materialized intermediates and stored tables.

On a cluster the shared folder comes from ``spark.checkpoint.dir`` (or an explicit
``spark.weekscope.store``). Only a local-mode session without either setting gets a fresh temporary
folder of its own; a cluster session without one is an error, because a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_STORE_CONF = "spark.weekscope.store"
# Version of the stored tables' and stream states' layout. Stored marts, history and streaming
# checkpoints live under a folder named with it, so a release that changes a layout starts fresh
# instead of resuming from state it cannot read.
LAYOUT_VERSION = 6


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if "/" in current else current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running weekscope jobs")
        configured = tempfile.mkdtemp(prefix="weekscope-")
    sc.setCheckpointDir(configured)
    return configured


def store_root(spark: SparkSession) -> str:
    """Root folder for stored tables: ``spark.weekscope.store``, else ``<checkpoint dir>/weekscope``."""
    explicit = spark.conf.get(_STORE_CONF, None)
    if explicit:
        return explicit
    return os.path.join(checkpoint_root(spark), "weekscope")


def dataset_store(spark: SparkSession, data_dir: str) -> str:
    """Stored tables of one input dataset, keyed by its location."""
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(store_root(spark), f"data-{key}-layout{LAYOUT_VERSION}")


def listed_files(spark: SparkSession, paths) -> dict[str, tuple[int, int]]:
    """Size and modification time of the files directly in the given folders, from bulk listings.

    One listing per directory (not one call per file), so the cost on the driver stays small for an
    export of many thousands of files.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = {}
    for root in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(root)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            continue
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isFile() and not name.startswith((".", "_")):
                out[status.getPath().toUri().getPath()] = (status.getLen(), status.getModificationTime())
    return out


def input_fingerprint(df: DataFrame) -> str:
    """A digest of the files a DataFrame scans: path, size and modification time of each.

    Appending, replacing or removing export files changes it, so tables cached under it are rebuilt.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    wanted = {jvm.org.apache.hadoop.fs.Path(f).toUri().getPath() for f in df.inputFiles()}
    parents = {os.path.dirname(p) for p in wanted}
    files = listed_files(spark, sorted(parents))
    digest = hashlib.sha1()
    for path in sorted(wanted):
        size, mtime = files.get(path, (-1, -1))
        digest.update(f"{path}|{size}|{mtime}\n".encode())
    return digest.hexdigest()[:16]


def _complete_copies(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    done = [s.getPath() for s in fs.listStatus(hpath) if fs.exists(s.getPath().suffix("/_SUCCESS"))]
    return sorted(p.toString() for p in done)


def cached_table(spark: SparkSession, folder: str, build) -> DataFrame:
    """The table stored under ``folder``, built by ``build()`` and stored first when no complete copy exists.

    Each writer stores into its own sub-folder, and only copies whose write finished are read, so two
    jobs building the same table at once, or a job stopped halfway, never leave a partial table behind.
    """
    copies = _complete_copies(spark, folder)
    if not copies:
        df = build()
        target = os.path.join(folder, uuid.uuid4().hex)
        df.write.parquet(target)
        return spark.read.schema(df.schema).parquet(target)
    return spark.read.parquet(copies[0])


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as a Parquet table in the shared checkpoint folder and reads it back.

    This cuts the lineage: an executor lost after this point costs a re-read of the written files,
    not a recomputation from the raw export. The written table also gives the planner its real size,
    so small per-week tables are broadcast in later joins (within the broadcast threshold) instead of
    being shuffled.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "weekscope-tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
