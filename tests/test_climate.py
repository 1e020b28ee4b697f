"""The monthly climate against its SQL."""

import duckdb
import pytest

from meteomart.plans.climate import monthly_climate
from meteomart.plans.sql import oracle_statements


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_climate(spark, data_dir, scale):
    con = duckdb.connect()
    for name in ("logged_facts", "stored_conditions"):
        con.execute(f"create view {name} as select * from '{data_dir}/{scale}/{name}.parquet'")

    def by_key(rows):
        return {(r[0], r[1]): (r[2], None if r[3] is None else round(r[3], 6), *r[4:]) for r in map(tuple, rows)}

    want = con.execute(oracle_statements()["monthly_climate"]).fetchall()
    got = monthly_climate(spark, f"{data_dir}/{scale}").collect()
    assert by_key(got) == by_key(want) and len(got) == len(want) > 0
