"""Session and storage helpers.

Jobs that write tables or cut lineage use the shared folder that the cluster
names in ``spark.checkpoint.dir``. A session without that setting only gets a
folder of its own when it runs in local mode (tests, notebooks on a laptop);
on a cluster the setting is required, because a machine-local folder is not
visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def make_session(master: str = "local[*]", app: str = "textmine",
                 shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for:
    adaptive execution with skew-join splitting, UTC session time and no web
    UI."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(_DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``; when it is unset and the session is
    local, creates a private folder and registers it as the checkpoint
    directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if path:
        current = sc.getCheckpointDir()
        if current is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="textmine-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh location under the shared folder for one written table.

    Every call gets its own folder, so a job never overwrites or deletes
    output that an earlier run left behind.
    """
    return os.path.join(shared_dir(spark), "tables", name, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared folder and read again: lineage ends
    there, and later joins are planned from the table's true size."""
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
