"""Size limit for the Arrow batches that a task sends to its Python worker."""

from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few MiB, unless the session already configures a size.

    Spark's default is 64 MiB, and a running task holds several copies of its batch off-heap, where
    executor memory is limited. The operators process one megabyte at a time and do not benefit from
    larger batches. A longer text is still sent whole, and results do not depend on the batch size.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
