"""Headed CSV base tables: writing and reading back keeps every row; empty cells read as missing."""

import os

import pytest
from pyspark.sql import functions as F

from subledger.sources.schemas import BASE_SCHEMAS
from subledger.sources.tables import read_base, read_base_csv, write_base_csv
from tests.compare import normalized


@pytest.mark.parametrize("name", sorted(BASE_SCHEMAS))
def test_csv_round_trip(spark, data_root, scratch, name):
    src = read_base(spark, os.path.join(data_root, "odd"), name)
    path = os.path.join(scratch, f"{name}.csv")
    write_base_csv(src, path)
    back = read_base_csv(spark, path, name)
    expected = src.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                           for c, t in src.dtypes])
    assert back.columns == src.columns
    assert normalized(back.collect()) == normalized(expected.collect())


def test_reads_quotes_and_line_breaks_written_by_pandas(spark, scratch):
    import pandas as pd
    row = {f.name: None for f in BASE_SCHEMAS["base_customers"].fields}
    rows = [row | {"customer_id": "C1", "industry": 'say "hi", twice\nthen stop'}, row | {"customer_id": "C2", "industry": "plain"}]
    path = os.path.join(scratch, "customers.csv")
    pd.DataFrame(rows).to_csv(path, index=False)
    got = {r.customer_id: r.industry for r in read_base_csv(spark, path, "base_customers", multi_line=True).collect()}
    assert got == {r["customer_id"]: r["industry"] for r in rows}
    write_base_csv(spark.createDataFrame([(1, 'a "b"')], "i int, t string"), os.path.join(scratch, "quoted"))
    parts = [f for f in os.listdir(os.path.join(scratch, "quoted")) if f.endswith(".csv")]
    assert [t for f in parts for t in pd.read_csv(os.path.join(scratch, "quoted", f))["t"]] == ['a "b"']
