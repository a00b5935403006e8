"""Session helpers: a tuned builder and the shared folders jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

TABLES_CONF = "candlewick.tables.dir"


def build_session(master: str | None = None, app_name: str = "candlewick", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    UTC session time, adaptive execution (runtime coalescing, skew-join
    splitting, broadcast only after a shuffle has measured the small side)
    and Arrow for the few pandas steps.  Coalescing keeps partitions of at
    least 64 KB, so a small shuffle by symbol still spreads the per-series
    windows over all cores; large shuffles are sized by the advisory size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    It is where lineage is cut and where streaming checkpoints and job tables
    go when no tables folder is named.  When the session names none, a
    ``_checkpoints`` folder in the session's warehouse (shared storage on a
    cluster) is set once and used from then on.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf_dir = warehouse.rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def tables_dir(spark: SparkSession) -> str:
    """Root folder of the tables the jobs publish.

    ``candlewick.tables.dir`` when set, else a ``candlewick`` folder beside
    the checkpoints in the shared checkpoint folder.
    """
    root = spark.conf.get(TABLES_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/candlewick-tables"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{tables_dir(spark)}/{name}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the tables root for one run of a job (streams, scratch)."""
    return f"{tables_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def input_path(root: str, table: str) -> str:
    """Path of a stored input table in a folder of Parquet tables."""
    return os.path.join(root, f"{table}.parquet")
