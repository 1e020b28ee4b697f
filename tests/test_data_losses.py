"""Rows that a fixed end date, a table in many files or a null column must not lose."""

import os
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from meteomart.plans import queries
from tests.helpers import landing_file


def test_range_reaches_the_last_finished_day(spark, data_dir):
    days = {r[0] for r in queries.publish_range(spark, f"{data_dir}/sf0.001").select("date_local").distinct().collect()}
    assert max(days) == date(2024, 3, 31)


def test_stream_reads_a_table_in_many_files(spark, data_dir, tmp_path):
    for name in ("stored_cities", "stored_conditions", "stored_observations", "stored_facts", "stored_daily"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    source = landing_file(f"{data_dir}/sf0.001")
    landed = spark.read.parquet(source)
    landed.coalesce(1).write.parquet(f"{tmp_path}/{os.path.basename(source)}")
    whole = queries.ingest_stream(spark, f"{data_dir}/sf0.001")
    assert queries.ingest_stream(spark, str(tmp_path)).count() == whole.count() > 1000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_broken_references(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    want = []
    for table, key, parent, relation in (
        ("logged_history", "city_id", "logged_cities", "history_city"),
        ("logged_facts", "city_id", "logged_cities", "facts_city"),
        ("logged_daily", "city_id", "logged_cities", "daily_city"),
        ("logged_history", "condition_id", "stored_conditions", "history_condition"),
        ("logged_facts", "condition_id", "stored_conditions", "facts_condition"),
    ):
        first = con.execute(f"describe select * from '{folder}/{parent}.parquet'").fetchall()[0][0]
        want += con.execute(
            f"select '{relation}', {key}, count(*) from '{folder}/{table}.parquet' where {key} is not null "
            f"and {key} not in (select {first} from '{folder}/{parent}.parquet') group by 2"
        ).fetchall()
    got = [tuple(r) for r in queries.broken_references(spark, folder).collect()]
    assert sorted(got) == sorted(want) and got
