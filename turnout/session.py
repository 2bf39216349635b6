"""Spark session setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

_STORED_BYTES_PER_PARTITION = 64 * 1024**2

# Beyond this many partitions, tracking shuffle blocks costs more than letting tasks spill.
MAX_PARTITIONS = 200_000

# Stores the last auto-tuned partition count, to distinguish it from a user-configured value.
_AUTO_PARTITIONS_KEY = "spark.turnout.fittedPartitions"


def build_session(
    master: str | None = None, spark_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording the call site of every column expression takes longer than planning the query.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("turnout").config(
        map=defaults | (spark_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless the user has configured it.

    Spark's default of 200 is too many for a laptop and far too few for terabytes.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) in (
        None,
        spark.conf.get(_AUTO_PARTITIONS_KEY, None),
    ):
        num_partitions = min(input_bytes // _STORED_BYTES_PER_PARTITION, MAX_PARTITIONS)
        for key in ("spark.sql.shuffle.partitions", _AUTO_PARTITIONS_KEY):
            spark.conf.set(
                key, max(num_partitions, 2 * spark.sparkContext.defaultParallelism)
            )
