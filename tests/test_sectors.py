import numpy as np
import pytest

from table_helpers import data_dir
from valuelens.plans import jobs


def _brute_upgma(names, d):
    clusters = [frozenset([n]) for n in names]
    idx = {n: i for i, n in enumerate(names)}
    out = []
    while len(clusters) > 1:
        cands = []
        for i, a in enumerate(clusters):
            for b in clusters[i + 1:]:
                dist = np.mean([d[idx[x], idx[y]] for x in a for y in b])
                cands.append((dist, sorted(a | b), a, b))
        dist, mem, a, b = min(cands, key=lambda c: (c[0], c[1]))
        clusters = [c for c in clusters if c not in (a, b)] + [a | b]
        out.append((len(out) + 1, mem, dist))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cluster_order_on_tables(spark, folder):
    root = data_dir(folder)
    got = jobs.sector_cluster_order(spark, root).toPandas()
    dist = jobs.sector_distance(spark, root).toPandas()
    for entity, g in got.groupby("entity"):
        g = g.sort_values("step")
        assert list(g["step"]) == list(range(1, len(g) + 1))
        assert (g["height"].diff().dropna() >= -1e-12).all()
        dd = dist[dist.entity == entity]
        names = sorted(set(dd.series_a))
        assert len(g) == len(names) - 1
        m = dd.pivot(index="series_a", columns="series_b", values="distance").loc[names, names]
        want = _brute_upgma(names, m.to_numpy())
        assert [list(x) for x in g["members"]] == [w[1] for w in want]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leaf_order_on_tables(spark, folder):
    root = data_dir(folder)
    leaves = jobs.sector_leaf_order(spark, root).toPandas()
    steps = jobs.sector_cluster_order(spark, root).toPandas()
    for entity, g in leaves.groupby("entity"):
        g = g.sort_values("position")
        assert list(g["position"]) == list(range(1, len(g) + 1))
        last = steps[steps.entity == entity].sort_values("step").iloc[-1]
        assert sorted(g["series"]) == list(last["members"])
        pos = {s: i for i, s in enumerate(g["series"])}
        for m in steps[steps.entity == entity]["members"]:
            idx = sorted(pos[s] for s in m)
            assert idx == list(range(idx[0], idx[0] + len(idx)))
