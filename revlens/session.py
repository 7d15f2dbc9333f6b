"""Session settings and shared storage locations.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which must be storage every
executor can reach. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a review job expects; callers building their own session may copy them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName("revlens")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: a job must not silently write to a
    folder only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``default`` as the checkpoint folder only when the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(default)
        root = default
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/revlens/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whatever filesystem the session reaches it by."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


_SHIPPED_KEY = "spark.revlens.pyfile"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python inside tasks (``mapInPandas``) need the package on
    every executor. It is zipped once per session into the shared checkpoint
    folder and added with ``addPyFile``.
    """
    import os
    import shutil
    import tempfile

    if spark.conf.get(_SHIPPED_KEY, None):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    with tempfile.TemporaryDirectory() as scratch:
        archive = shutil.make_archive(
            os.path.join(scratch, "revlens"), "zip", os.path.dirname(package_dir), "revlens"
        )
        target = f"{fresh_dir(spark, 'pyfiles')}/revlens.zip"
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        dst = jvm.org.apache.hadoop.fs.Path(target)
        dst.getFileSystem(conf).copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(archive), dst)
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_KEY, target)
