"""Session settings and the shared work folder.

Jobs that must cut lineage or keep state (checkpoints, stored tables,
streaming progress) write under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage (HDFS, object
store, NFS); the library reads it from the session and never picks a
machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Where the folder is recorded when a running session refuses to change
# spark.checkpoint.dir (a core setting, fixed once the context starts).
WORK_DIR_KEY = "spark.buyerscope.checkpoint.dir"

# Settings the analyses rely on: adaptive execution re-plans joins and
# coalesces small shuffles at run time and splits skewed join partitions
# (one product sits on about a tenth of all order lines).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "buyerscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``checkpoint_dir`` is only applied when the session has none yet.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    if checkpoint_dir and "spark.checkpoint.dir" not in conf:
        # Only takes effect when this call starts the context.
        conf["spark.checkpoint.dir"] = checkpoint_dir
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark, required=False):
        use_checkpoint_dir(spark, checkpoint_dir)
    return spark


def use_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Name ``path`` as the session's shared checkpoint folder.

    A running context refuses a new ``spark.checkpoint.dir``; the folder is
    then recorded under :data:`WORK_DIR_KEY` for this session instead.
    """
    try:
        spark.conf.set("spark.checkpoint.dir", path)
    except AnalysisException:
        spark.conf.set(WORK_DIR_KEY, path)
    spark.sparkContext.setCheckpointDir(path)


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get(WORK_DIR_KEY, None)
    if not value and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(it holds checkpoints, stored tables and stream progress)"
        )
    return value.rstrip("/") if value else None


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{folder}/rdd-checkpoints")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/buyerscope/{name}/run-{uuid.uuid4().hex[:12]}"
