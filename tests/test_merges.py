import pytest
from valuelens.operators import history as hist


def test_merge_history_hand_case(spark):
    cols = "entity string, yr_qtr string, op_eps double"
    stored = spark.createDataFrame([("E", "2024-Q1", 10.0), ("E", "2024-Q2", None),
                                    ("F", "2024-Q2", None)], cols)
    load = spark.createDataFrame([("E", "2024-Q1", 11.0), ("E", "2024-Q2", 12.0)], cols)
    got = {(r.entity, r.yr_qtr): (r.op_eps, r.source)
           for r in hist.merge_history(stored, load).collect()}
    assert got == {("E", "2024-Q1"): (10.0, "stored"), ("E", "2024-Q2"): (12.0, "load"),
                   ("F", "2024-Q2"): (None, "stored")}


def test_merge_sectors_hand_case(spark):
    cols = "entity string, year string, sector string, op_eps double, op_pe double, rep_eps double, rep_pe double"
    stored = spark.createDataFrame(
        [("E", "2023", "INDEX", 1.0, 1.0, 1.0, 1.0), ("E", "2023", "A", 1.0, 1.0, 1.0, 1.0),
         ("E", "2024", "INDEX", 2.0, 2.0, None, None), ("E", "2024", "B", 2.0, 2.0, None, None),
         ("E", "2025", "INDEX", 3.0, 3.0, None, None)], cols)
    load = spark.createDataFrame(
        [("E", "2023", "INDEX", 9.0, 9.0, 9.0, 9.0), ("E", "2024", "INDEX", 8.0, 8.0, 8.0, 8.0)], cols)
    got = {(r.year, r.sector): (r.op_eps, r.source) for r in hist.merge_sectors(stored, load).collect()}
    assert got == {("2023", "INDEX"): (1.0, "stored"), ("2023", "A"): (1.0, "stored"),
                   ("2024", "INDEX"): (8.0, "load"), ("2025", "INDEX"): (3.0, "stored")}
