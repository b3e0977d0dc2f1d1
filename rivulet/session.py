"""Session settings the jobs are written for, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: ANSI on (try_* functions handle bad text), UTC clock, adaptive
# execution so shuffle partitions coalesce, skewed joins split and small join sides broadcast
# after their real size is known.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "rivulet",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # local mode runs every task inside the driver JVM
        conf["spark.driver.memory"] = os.environ.get("RIVULET_DRIVER_MEMORY", "16g")
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it in ``spark.checkpoint.dir``.

    A folder is only chosen here when the setting is absent (a local session); on a cluster the
    configured shared folder is always used.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="rivulet-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one job's written intermediate tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{os.getpid()}-{next(_counter)}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``rivulet`` importable by the Python workers of a local session.

    Grouped pandas functions are pickled by reference to this package, so workers must import it.
    A cluster ships it with ``--py-files`` or an installed wheel; a local session gets a zip of
    the package added once, whatever folder the session was started from.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or id(sc) in _SHIPPED:
        return
    import shutil
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="rivulet-code-")
    archive = shutil.make_archive(os.path.join(folder, "rivulet"), "zip", os.path.dirname(package), "rivulet")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()
