"""Session settings the jobs rely on, and the shared work folder.

Jobs never build their own session: they receive one and only adjust
SQL settings that are safe to change at run time.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_RUNTIME_CONF = {
    # Hours and days are UTC everywhere.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan at run time: coalesce small shuffles, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Keyed stream state lives in RocksDB so it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Used where the session sets nothing itself. A task unpacks several times the bytes it
# reads to sort or group them, so these bound its memory however large the tables are.
_DEFAULT_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
    # Very large tables are cut into larger pieces instead of ever more tasks.
    "spark.sql.files.maxPartitionNum": "20000",
}


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers of a local session, once.

    Same as ``spark-submit --py-files``, which is how a cluster job ships it:
    on a cluster nothing is done here.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="brook-pyfiles-")
    zip_path = os.path.join(out_dir, "brook.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    arc = os.path.join("brook", os.path.relpath(full, pkg_dir))
                    zf.write(full, arc)
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the run-time settings every job assumes (UTC, AQE, RocksDB state),
    partition sizes where the session has none of its own, and make the package
    importable on the executors."""
    ship_package(spark)
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            try:
                spark.conf.set(key, value)
            except Exception:
                # Static settings cannot change on a live session; keep theirs.
                pass
    return spark


@contextmanager
def state_rows_uncounted(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started within it don't count the rows of their RocksDB state.

    The count is only a metric, but costs a lookup for every row that is written. A
    session that sets this itself keeps its own setting.
    """
    key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Only a local
    session without that setting gets a fresh private folder, which is then
    recorded as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="brook-work-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused sub-folder of the work root for one run of a job."""
    root = work_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
