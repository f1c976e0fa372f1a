"""Parallelism for row-multiplying steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def explode_partitions(df: DataFrame, factor: int = 1) -> int:
    """Partitions to use before a step that multiplies rows (interval → days).

    Adaptive execution sizes partitions by the small interval input; pinning
    the count to the configured shuffle parallelism keeps the exploded output
    spread over the whole cluster.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        default = spark.sparkContext.defaultParallelism
    except Exception:
        default = shuffle
    return max(shuffle, default) * factor


# Target day rows per partition when the size of an explode is known
# (about 1 GB of narrow fact rows).
ROWS_PER_PARTITION = 20_000_000


def partitions_for_rows(df: DataFrame, rows: int, each: int = ROWS_PER_PARTITION) -> int:
    """Partitions for ``rows`` output rows: the configured parallelism at least,
    more when the output would exceed ``each`` rows per partition."""
    return max(explode_partitions(df), -(-rows // each))
