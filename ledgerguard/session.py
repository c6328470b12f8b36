"""Session settings and shared storage locations.

Jobs run on a session supplied by the caller.  They only adjust settings that
are safe to change at run time (time zone, state store) and keep every
intermediate table under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


_SHIPPED: set[str] = set()
_TEMPORARY: ContextVar[tuple[list[str], ...]] = ContextVar("temporary", default=())


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC session time, RocksDB state and short generated methods.

    The JVM only interprets methods of more than 8,000 bytes, which Spark makes
    of long projections such as the decoding of messages, unless told not to.
    Also makes the package importable by Python workers (see ``ship_package``).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per Spark application.

    Jobs with Pandas UDFs run package code in Python workers; a cluster whose
    workers do not have the package installed gets it as a zip archive (the
    same thing ``spark-submit --py-files`` does), written under the shared
    folder.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    folder = run_dir(spark, "package")
    if "://" in folder and not folder.startswith("file:"):
        # addPyFile serves the archive from the driver, so code (never data)
        # may be staged on the driver's own disk when the shared folder is remote.
        folder = tempfile.mkdtemp(prefix="ledgerguard-package-")
    folder = folder.replace("file://", "").replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "ledgerguard.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.join("ledgerguard", os.path.relpath(full, root)))
    sc.addPyFile(archive)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh private folder; a cluster session must name one.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="ledgerguard-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def artifact_dir(spark: SparkSession) -> str:
    """Where models, metrics, baselines and the registry of this session live."""
    return spark.conf.get("ledgerguard.artifacts", None) or f"{shared_dir(spark)}/artifacts"


def cut_lineage(df: DataFrame, spark: SparkSession, name: str, outlives: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Used where a table feeds several jobs (or several passes of one job): the
    later passes read the written files instead of recomputing the plan, and a
    lost executor only costs the files it had not yet written.  Inside
    ``temporary_tables`` the files go when the block ends; ``outlives`` marks
    the block's result, which stays until the surrounding block ends, if any.
    """
    path = run_dir(spark, name)
    blocks = _TEMPORARY.get()[: -1 if outlives else None]
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``cut_lineage`` writes inside the block when it ends."""
    written: list[str] = []
    token = _TEMPORARY.set((*_TEMPORARY.get(), written))
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        for path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """A pattern that matches just the table, as streams read one file only by a pattern and a folder by either."""
    return table_path(tables_dir, name)[:-1] + "[t]"


def table_state(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A digest of the files that make up a table: their paths, sizes and times of change."""
    from pyspark.sql import functions as F

    prepare(spark)
    files = spark.read.parquet(table_path(tables_dir, name)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    row = files.agg(F.count("*"), F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the ledger, feed, label or registry set."""
    prepare(spark)
    return spark.read.parquet(table_path(tables_dir, name))
