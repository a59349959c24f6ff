"""Console reports that jobs print while they run (previews, accuracies, rejects)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from kiln.session import job_path

log = logging.getLogger("kiln")


def note(message: str) -> None:
    """Print one report line."""
    print(f"[kiln] {message}", flush=True)
    log.info(message)


def preview(df: DataFrame, order: list[str], n: int = 10, title: str = "preview") -> None:
    """Print the first ``n`` rows in ``order`` (a top-n, not a full sort)."""
    rows = df.orderBy(*order).limit(n).collect()
    note(f"{title}: {len(rows)} rows")
    for row in rows:
        note("  " + ", ".join(f"{k}={v}" for k, v in row.asDict().items()))


def store_rejects(rejects: DataFrame, job: str, what: str, tables_dir: str, order: str, shown: int = 20) -> str:
    """Write all rejected rows as a table; print their number, the table's path and the first ``shown`` of them."""
    path = job_path(rejects.sparkSession, "rejects", job, source=tables_dir)
    rejects.write.mode("overwrite").parquet(path)
    stored = rejects.sparkSession.read.parquet(path)
    note(f"{job}: {stored.count()} {what}, all listed in {path}")
    for row in stored.orderBy(order).limit(shown).collect():
        note("  " + ": ".join(str(value) for value in row))
    return path
