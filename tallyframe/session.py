"""Session construction and the shared scratch area for intermediate outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here assumes: UTC timestamps, adaptive execution with
# partition coalescing and skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "tallyframe", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so it
    must be visible to every executor (HDFS, object store or shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with; a fresh
        # temporary folder is the shared folder.
        import tempfile

        root = tempfile.mkdtemp(prefix="tallyframe-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tallyframe/{label}-{uuid.uuid4().hex[:12]}"


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, the cluster's default where it names none, as Spark's own readers resolve it."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
