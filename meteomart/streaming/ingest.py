"""Continuous ingest: micro-batches of newly landed lines, loaded one whole collector run after the other.

The warehouse tables themselves are the state: every load anti-joins against
what is stored, so a micro-batch replayed after a failure adds nothing twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.plans.landing import load_whole_runs, take_in
from meteomart.schemas import CONDITIONS, LANDED
from meteomart.sources.tables import Warehouse


def landed_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_files: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """A streaming DataFrame of landed lines from a folder of files.

    ``fmt`` is ``"parquet"`` for landed tables or ``"jsonl"`` for JSON Lines
    bodies that carry their own ``poll_seq``; ``glob`` keeps only the file
    names it matches.
    """
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt == "parquet":
        return reader.schema(LANDED).parquet(source)
    if fmt != "jsonl":
        raise ValueError(f"unknown landing format {fmt!r}")
    text = reader.text(source).withColumnRenamed("value", "body")
    return text.select(
        F.get_json_object("body", "$.poll_seq").cast("long").alias("poll_seq"),
        F.lit(None).cast("long").alias("run_id"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(None).cast("string").alias("landing_file"),
        F.lit(None).cast("string").alias("requested_city"),
        F.lit(None).cast("int").alias("http_status"),
        "body",
    )


def ingest_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    fmt: str = "parquet",
    on_invalid: str = "reject_run",
    max_files: int | None = None,
    available_now: bool = True,
    glob: str | None = None,
    conditions: str = CONDITIONS,
    wait: timedelta = timedelta(hours=1),
    finish: bool = True,
):
    """Loads new files under ``source`` in micro-batches; files already loaded aren't read again.

    ``wait`` is how long after its fetch a run's last line may land; lines that
    land later are judged as a run of their own. With ``available_now`` the
    query processes what has landed and stops, and with ``finish`` the runs
    that still wait are then loaded as they are; otherwise the next call goes on
    with them. Without ``available_now`` the started query is returned.
    """
    stream = landed_stream(spark, source, fmt, max_files, glob)
    wh = Warehouse(spark, root)
    wh.init_tables()

    def load(batch: DataFrame, number: int) -> None:
        take_in(wh, batch, wait, on_invalid, conditions)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if finish:
            load_whole_runs(wh, timedelta(0), on_invalid)
    return query
