"""Closest peers of an index: against SQL on the tables, and on made-up prices."""

import numpy as np
import pytest

from table_helpers import assert_same_rows, data_dir, duck_for
from valuelens.operators.peers import INDEX_PEERS_SQL, index_peers
from valuelens.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_peers_equal_sql(spark, scale):
    root = data_dir(scale)
    assert_same_rows(jobs.index_peers(spark, root).toPandas(), duck_for(root).sql(INDEX_PEERS_SQL).df(), ["entity", "rank"])


def _made_up(spark, prices):
    rows = [(e, f"{2000 + i // 4}-Q{i % 4 + 1}", None if p is None else float(p)) for e, ps in prices.items() for i, p in enumerate(ps)]
    return spark.createDataFrame(rows, "entity string, yr_qtr string, price double")


def test_blocks_ties_and_series_without_peers(spark):
    """Made-up prices: B and C are A in other currencies, so all three correlate fully."""
    path = 100 * np.cumprod(1 + np.sin(np.arange(24)) / 10)
    other = 50 * np.cumprod(1 + np.cos(np.arange(24) * 2) / 10)
    history = _made_up(spark, {
        "A": path, "B": path * 0.1, "C": path * 7, "D": other, "flat": [0.1 * 2 ** i for i in range(24)],
        "short": path[:20], "gap": [*path[:12], None, *path[13:]], "zero": [0.0] * 24})
    whole = sorted(map(tuple, index_peers(history).collect()))
    got = {(r[0], r[1]): r[2:] for r in whole}
    assert [got["A", i][0] for i in (1, 2, 3, 4)] == ["B", "C", "gap", "D"]
    assert got["A", 1][1:] == (pytest.approx(1.0), 23)
    assert got["A", 3][2] == 21  # a missing price takes two returns away
    assert {e for e, _ in got} == {"A", "B", "C", "D", "gap"}
    blocks = sorted(map(tuple, index_peers(history, block=2).collect()))
    assert [r[:3] for r in blocks] == [r[:3] for r in whole]


def test_no_rows_without_history(spark):
    assert index_peers(_made_up(spark, {})).count() == 0
