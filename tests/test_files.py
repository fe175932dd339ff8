"""File discovery and the three cold-path scans over a small tree built here.

Every file and order below is made up for the test.
"""

from __future__ import annotations

import io
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlake.plans import reconcile
from orderlake.storage import local_path

HEADER = "order_id,customer_id,product,category,quantity,unit_price,order_date,status\n"


def _parquet(quantity_type) -> bytes:
    table = pa.table({"order_id": ["P-1", "P-2"], "product": ["Pen", "Ink"],
                      "quantity": pa.array([2, 5_000_000_000], quantity_type), "unit_price": [1.5, float("nan")]})
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


TREE = {
    "silver/csv/2025/01/02/a.csv": HEADER + 'C-1,U1,"Desk, oak",,2,10.00,2025-01-01,new\nC-2,U2,Lamp,Home,2.5,N/A,02/01/2025\n',
    "silver/csv/2025/01/03/ORDERS-1.CSV": "product,order_id\nChair,C-3\n",  # reordered header
    "silver/csv/2025/01/03/deeper/more/b.csv": HEADER + "C-4,U4,Rug,Home,1,Inf,TBD,x,extra\n",
    "silver/csv/2025/01/03/head.csv": HEADER,
    "silver/csv/2025/01/03/c.csv.gz": "not read",
    "silver/csv/2025/01/03/misfiled.json": '{"order_id": "J-9", "product": "No"}\n',
    "silver/json/2025/01/02/l.json": '{"order_id": "J-1", "product": "Cup", "quantity": 3, "unit_price": "NaN"}\n'
                                     '[{"order_id": "J-2", "product": "Mug", "quantity": "3"}]\n',
    "silver/json/2025/01/02/pretty.json": '[\n  {"order_id": "J-3"}\n]\n',
    "silver/json/2025/01/02/cols.json": '{"order_id": {"0": "J-4"}, "product": {"0": "Bowl"}}\n',
    "silver/parquet/2025/01/02/p64.parquet": _parquet(pa.int64()),
    "silver/notes-1.txt": "hello",
}


@pytest.fixture(scope="module")
def tree(spark):
    from orderlake.storage import scratch_path

    root = scratch_path(spark, "files")
    for rel, content in TREE.items():
        path = os.path.join(local_path(root), rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content if isinstance(content, bytes) else content.encode())
    return root


def test_missing_format_is_empty(spark, tree):
    empty = reconcile.scan_empty_format(spark, f"{tree}/silver/json/2025", "json")
    assert empty.count() == 0
    assert [f.dataType.simpleString() for f in empty.schema.fields] == [
        "string", "string", "string", "string", "int", "double", "string", "string"]


def test_reconcile_tree(spark, tree):
    out = {r.order_id: r for r in reconcile.reconciled_rows(spark, tree).collect()}
    assert "J-3" not in out and "C-1" in out and "P-2" in out
    assert out["C-1"].category == "Unknown" and str(out["C-1"].order_date_clean) == "2025-01-01"
