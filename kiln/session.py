"""Session helpers: where jobs may write, and how big a broadcast may be."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the folder all nodes share, as named by ``spark.checkpoint.dir``.

    Jobs write models, checkpoints and landed tables below it.  On a cluster
    the setting must be present; a machine-local folder would not be seen by
    other executors.  In local mode, and only when the setting is absent, a
    fresh temporary folder stands in for it.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every node shares"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_DIRS:
        path = tempfile.mkdtemp(prefix="kiln-")
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
        _LOCAL_DIRS[key] = path
    return _LOCAL_DIRS[key]


def job_path(spark: SparkSession, *parts: str, source: str | None = None) -> str:
    """A path below the shared folder for one job's output.

    With ``source`` (the input tables folder) the path also carries a short
    digest of it, so reruns over the same input reuse their output and
    checkpoints while different inputs never collide.
    """
    tail = list(parts)
    if source is not None:
        import hashlib

        tail.append("src-" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12])
    return "/".join([shared_dir(spark), "kiln", *tail])


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hpath = _file_system(spark, path)
    return bool(files.exists(hpath))


def file_stamp(spark: SparkSession, path: str) -> str:
    """Size and time of a file or folder, which change when it is replaced or gains files."""
    files, hpath = _file_system(spark, path)
    return f"{files.getContentSummary(hpath).getLength()}-{files.getFileStatus(hpath).getModificationTime()}"


def require_shared_path(spark: SparkSession, path: str) -> str:
    """Refuse a relative path off local mode, where nodes would not share it."""
    master = spark.sparkContext.master or ""
    if not master.startswith("local") and "://" not in path and not path.startswith("/"):
        raise ValueError(f"model path {path!r} is relative; use a path all nodes share")
    return path


_SHIPPED: set[int] = set()


# Thread-pool settings of the BLAS libraries NumPy may load.
BLAS_THREAD_VARIABLES = ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS")


def single_threaded_blas(spark: SparkSession) -> None:
    """Give executor Python workers one BLAS thread each, unless already configured.

    Spark runs one task per core; a BLAS library that also starts one thread
    per core in every task oversubscribes the machine.  Spark
    sets ``OMP_NUM_THREADS`` for Python workers from the task's cores; the
    library-specific variables, which take precedence, are set the same way
    here.  Python workers take them from the context's executor environment.
    """
    env = spark.sparkContext.environment
    conf = spark.sparkContext.getConf()
    for name in BLAS_THREAD_VARIABLES:
        if name not in env and not conf.contains(f"spark.executorEnv.{name}"):
            env[name] = "1"


def ship_package(spark: SparkSession) -> None:
    """Make ``kiln`` importable in executor Python workers (once per context).

    The package is zipped in memory on the Spark driver, written below the
    shared folder through the Hadoop file system, and handed to ``addPyFile``,
    as ``--py-files`` would; no machine-local folder is involved.
    """
    import hashlib
    import io
    import zipfile

    import kiln

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    single_threaded_blas(spark)
    root = os.path.dirname(os.path.abspath(kiln.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("kiln", os.path.relpath(full, root)))
    data = buf.getvalue()
    target = job_path(spark, "pyfiles", f"kiln-{hashlib.sha1(data).hexdigest()[:16]}.zip")
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        out = fs.create(hpath, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))


def spread_small(df, key: str | None = None):
    """Repartition a table read into fewer partitions than the cluster has cores.

    Small tables of large payloads (archives, image files) often arrive as one
    or two row groups; spreading them lets every core decode.  Tables that
    already have enough partitions are returned as they are, with no shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key) if key else df.repartition(cores)
