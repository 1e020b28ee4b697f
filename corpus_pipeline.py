"""From raw documents to packed training tokens, in stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteomart.llm.common import written
from meteomart.llm.contamination import without_items
from meteomart.llm.mixing import mix_documents
from meteomart.llm.near_duplicates import one_of_each_group
from meteomart.llm.quality import keep_good
from meteomart.llm.tokens import default_tokenizer, token_blocks


def drop_poor(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return without_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents, as often as the target weights of their sources ask for."""
    return mix_documents(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Blocks of packed token ids, in the order of the mix."""
    return token_blocks(docs, default_tokenizer())


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token blocks", pack_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
