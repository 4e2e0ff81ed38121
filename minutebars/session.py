"""Session settings the library relies on, and where jobs keep their files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_wall_clock(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Bar times are wall-clock text; parsing them in UTC keeps every minute as
    written (no daylight-saving gaps) and makes ``to_date``/``date_trunc`` act
    on the wall clock.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(app_name: str = "minutebars", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings this library is tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach.  Only a
    session without it (a local session, a test) gets a fresh folder of its
    own, which is then registered as the checkpoint directory; elsewhere its
    absence is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="minutebars-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder below the checkpoint root for one run of a job.

    Whatever is written there first makes it.
    """
    return checkpoint_root(spark).rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
