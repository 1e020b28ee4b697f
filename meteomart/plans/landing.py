"""Loads of landed lines that arrive bit by bit, as whole collector runs.

Whether a run is accepted depends on all of its lines, and these may land in
several files. So staged lines wait in a table of the warehouse until their run
had time to land, and runs are loaded in the order in which they were fetched:
the result doesn't depend on how the lines were cut into files and batches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.operators.incremental import new_rows
from meteomart.operators.payloads import conform, stage
from meteomart.plans.pipeline import load_staged
from meteomart.schemas import CONDITIONS, STG_FILES, STG_WAITING
from meteomart.sources.payloads import landing_files, read_landed_table, read_payloads, spread
from meteomart.sources.tables import Warehouse


def whole_runs(lines: DataFrame, wait: timedelta) -> DataFrame:
    """Adds ``whole``: the line's run was fetched ``wait`` or longer before the newest landing.

    Lines without a run or fetch time are runs of their own.
    """
    now = lines.agg(F.max("landed_at")).first()[0]
    runs = lines.where(F.col("run_id").isNotNull()).groupBy(F.col("run_id").alias("_run")).agg(F.max("fetched_at").alias("_fetched"))
    due = F.coalesce(F.col("_fetched") <= F.lit(now) - F.lit(wait), F.lit(True)) if now else F.lit(True)
    return lines.join(runs, F.col("run_id") == F.col("_run"), "left").withColumn("whole", due).drop("_run", "_fetched")


def load_whole_runs(wh: Warehouse, wait: timedelta, on_invalid: str = "reject_run") -> None:
    """Loads the waiting lines of all runs that had ``wait`` to land; the others go on waiting."""
    judged = whole_runs(wh.read("stg_waiting"), wait)
    due = judged.where("whole")
    if due.limit(1).count():
        load_staged(wh, due, on_invalid, report=False)
        wh.replace(judged.where(~F.col("whole")), "stg_waiting")


def take_in(wh: Warehouse, lines: DataFrame, wait: timedelta, on_invalid: str = "reject_run", conditions: str = CONDITIONS) -> None:
    """Stages newly landed lines beside those that wait, and loads the runs that are whole."""
    staged = conform(stage(spread(lines), conditions=conditions), STG_WAITING)
    wh.replace(wh.read("stg_waiting").unionByName(staged), "stg_waiting")
    load_whole_runs(wh, wait, on_invalid)


def ingest_folder(
    spark: SparkSession,
    folder: str,
    root: str,
    fmt: str = "parquet",
    on_invalid: str = "reject_run",
    glob: str | None = None,
    conditions: str = CONDITIONS,
    wait: timedelta = timedelta(hours=1),
    finish: bool = True,
) -> int:
    """Loads the files under ``folder`` that no earlier call has loaded, and returns how many there were.

    ``fmt`` is ``"parquet"`` for landed tables or ``"jsonl"`` for JSON Lines
    bodies; ``wait`` and ``finish`` are those of ``ingest_stream``. The table
    ``stg_files`` records each file once its lines are safe in the warehouse.
    After a failure before that, the file is read again, which adds nothing twice.
    """
    if fmt not in ("parquet", "jsonl"):
        raise ValueError(f"unknown landing format {fmt!r}")
    wh = Warehouse(spark, root)
    wh.init_tables()
    # The driver holds the names of new files only, as it does for every scan.
    found = new_rows(landing_files(spark, folder, glob), wh.read("stg_files"), ["path", "modified"]).collect()
    if found:
        read = read_landed_table if fmt == "parquet" else read_payloads
        take_in(wh, read(spark, [f["path"] for f in found]), wait, on_invalid, conditions)
        wh.append(spark.createDataFrame(found, STG_FILES), "stg_files")
    if finish:
        load_whole_runs(wh, timedelta(0), on_invalid)
    return len(found)
