"""Session helpers: a tuned local session for development and the shared
checkpoint folder that cuts long lineages."""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark import SparkContext
from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "wardstat") -> SparkSession:
    """A local session with the settings the library expects.

    On a cluster, build the session with the same SQL settings and name a
    shared folder in ``spark.checkpoint.dir``.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_SHARED: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh temporary folder
    (one per application); a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if sc.applicationId not in _LOCAL_SHARED:
        _LOCAL_SHARED[sc.applicationId] = tempfile.mkdtemp(prefix="wardstat-shared-")
    return _LOCAL_SHARED[sc.applicationId]


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session (Spark adds a
    per-application sub-folder under :func:`shared_dir`)."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if not current.isDefined():
        sc.setCheckpointDir(shared_dir(spark))
        current = sc._jsc.sc().getCheckpointDir()
    return current.get()


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Python UDFs are unpickled on executors, which then import this package.
    Clusters that install it on every executor need nothing; otherwise a zip
    of the package is added to the session once with ``addPyFile``. Models are
    fitted in several threads; Spark fails when two of them add it at a time.
    """
    with _SHIPPING:
        if spark.sparkContext.applicationId not in _SHIPPED:
            _ship(spark.sparkContext)


def _ship(sc: SparkContext) -> None:
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="wardstat-py-"), "wardstat.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.join("wardstat", os.path.relpath(path, root)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
