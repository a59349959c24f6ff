"""Tables stored by key, so that joins on the key move no rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

BUCKETS = 64


def store_keyed(rows: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``rows`` to ``path`` in ``buckets`` by ``key``, replacing what this function wrote there, and read them back.

    Tables stored with the same ``buckets`` join on ``key`` without a shuffle.  The
    number of files is that of the buckets: choose it so that a bucket fits a task.
    """
    spark = rows.sparkSession
    name = f"kiln_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
    # One task writes each bucket, so there is one file for each.
    writer = rows.repartition(buckets, key).write.mode("overwrite").option("path", path)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return spark.table(name)
