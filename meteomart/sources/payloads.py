"""Sources of landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.schemas import LANDED


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spreads a scan that has fewer splits than the cluster has cores.

    Parsing JSON is the costly step of a load; a landing of few large
    files would otherwise parse on few cores. A scan of many files already
    has enough splits and is returned unchanged, without a shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def landing_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """``path``, ``modified`` and ``bytes`` of all files under ``folder``, or of those whose names ``glob`` matches.

    Their content isn't read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select("path", F.col("modificationTime").alias("modified"), F.col("length").alias("bytes"))


def read_landed_table(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A Parquet table of landed lines: poll metadata plus the JSON body."""
    return spark.read.format("parquet").load(path).select(*[F.col(f.name).cast(f.dataType) for f in LANDED.fields])


def read_payloads(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Landed JSON Lines files, one response per line.

    Each line carries the ``poll_seq`` field that orders the polls; the
    run is unknown, so each line is its own run.
    """
    text = spark.read.text(path).withColumnRenamed("value", "body")
    seq = F.get_json_object("body", "$.poll_seq").cast("long")
    return text.select(
        seq.alias("poll_seq"),
        F.lit(None).cast("long").alias("run_id"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.input_file_name().alias("landing_file"),
        F.lit(None).cast("string").alias("requested_city"),
        F.lit(None).cast("int").alias("http_status"),
        "body",
    )
