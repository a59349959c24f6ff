"""Small files that every executor reads: written once to the shared folder, then fetched by Spark."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from kiln.session import job_path

_SENT: set[tuple[int, str]] = set()


def ship_bytes(spark: SparkSession, data: bytes, name: str) -> str:
    """Send ``data`` to all executors; returns the name to look up with ``SparkFiles.get``.

    The name carries a digest of the content, so equal content is sent once.
    """
    context = spark.sparkContext
    name = f"{hashlib.sha1(data).hexdigest()[:16]}-{name}"
    if (id(context), name) in _SENT:
        return name
    path = context._jvm.org.apache.hadoop.fs.Path(job_path(spark, "files", name))
    out = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path, True)
    out.write(bytearray(data))
    out.close()
    context.addFile(path.toString())
    _SENT.add((id(context), name))
    return name
