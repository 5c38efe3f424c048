"""Spark session helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's reliable checkpoint folder.

    Uses ``spark.checkpoint.dir`` (or one already set on the context); only
    when neither exists is ``fallback`` (a folder in the shared warehouse)
    set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(conf or fallback)
    return sc.getCheckpointDir()


def local_session(cores: int = 8, app: str = "spokehouse", **conf: str) -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        # Let the JIT compile large generated methods: wide cleaning
        # projections otherwise run as interpreted bytecode.
        .config("spark.driver.extraJavaOptions", "-XX:-DontCompileHugeMethods")
        .config("spark.executor.extraJavaOptions", "-XX:-DontCompileHugeMethods")
    )
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
