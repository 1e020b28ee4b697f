"""The tables of an input folder: landed responses, and the warehouse state that existed before them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.schemas import CDM_DAILY, CDM_FACT, DDS_CITIES, DDS_CONDITIONS, DDS_OBSERVATIONS
from meteomart.sources import fs
from meteomart.sources.payloads import read_landed_table

LANDING_SUFFIX = "_payloads.parquet"

# The stored tables and the warehouse tables they seed.
SEEDS = {
    "stored_cities": ("dds_cities", DDS_CITIES),
    "stored_conditions": ("dds_conditions", DDS_CONDITIONS),
    "stored_observations": ("dds_observations", DDS_OBSERVATIONS),
    "stored_facts": ("cdm_facts", CDM_FACT),
    "stored_daily": ("cdm_daily", CDM_DAILY),
}


class Landing(NamedTuple):
    """The landing table of a folder, and the key under which its responses list the sky's conditions."""

    folder: str
    file: str
    conditions: str

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.file}"


def landing(spark: SparkSession, tables_dir: str) -> Landing:
    """The one landing table ``<feed>_payloads`` in a folder; its responses list conditions under the feed's name."""
    found = [name for name in fs.children(spark, tables_dir) if name.endswith(LANDING_SUFFIX)]
    if len(found) != 1:
        raise ValueError(f"{tables_dir} must hold one *{LANDING_SUFFIX}, not {found}")
    return Landing(tables_dir, found[0], found[0].removesuffix(LANDING_SUFFIX))


def read_landing(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """The landed lines, and the key that lists conditions in their bodies."""
    table = landing(spark, tables_dir)
    return read_landed_table(spark, table.path), table.conditions


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An input table. The columns of a stored one get the warehouse's names and types, by position."""
    df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    if name not in SEEDS:
        return df
    return df.select(*[F.col(own).cast(f.dataType).alias(f.name) for own, f in zip(df.columns, SEEDS[name][1].fields, strict=True)])
