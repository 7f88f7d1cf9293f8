"""Hard negatives and whitening against plain NumPy.  All vectors are made up for the tests."""

import numpy as np
import pytest

from coolcrew.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, score double, part string, row_id int, angles int, n int"


def make(spark, rows):
    """Vectors with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, label, 0.5, "x", 1, 2, 3) for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def usable():
    random = np.random.default_rng(5)
    centers = random.normal(size=(6, 8))
    out = []
    for k in range(900):
        length = (0.2, 1, 30)[k % 3]
        vector = length * (centers[k % 6] + 0.2 * random.normal(size=8))
        out.append((k, [float(np.float32(x)) for x in vector], int(random.integers(3))))
    # A third of all rows are copies of one vector, in two labels; a few have length 0.
    out += [(1000 + k, [0.5] * 8, k % 2) for k in range(450)]
    return out + [(2000 + k, [0.0] * 8, k % 3) for k in range(5)]


@pytest.fixture(scope="module")
def odd():
    return [(3000, None, 1), (3100, [], 1), (3200, [1.0] * 7 + [None], 1), (3300, [1.0] * 7 + [float("nan")], 1),
            (3400, [float("inf")] * 8, 2), (3500, [1.0, 2.0], 1)]


def plain_negatives(rows, every):
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 2))
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    out = []
    for a in np.flatnonzero(ids % every == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:5]:
            other = order[labels[order] != labels[a]]
            fits = other[(50 * scores[p] <= 100 * scores[other]) & (100 * scores[other] <= 95 * scores[p])][:3]
            out += [(ids[a], ids[p], k + 1, ids[q], scores[p], scores[q]) for k, q in enumerate(fits)]
    return sorted(tuple(int(v) for v in r) for r in out)


@pytest.mark.parametrize("part_rows", [64, 8_192])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, usable, odd, part_rows):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", part_rows)
    df = make(spark, [*usable, *odd, (None, [1.0] * 8, 1), (4000, [1.0] * 8, None)])
    got = hard_negatives.mine_hard_negatives(df, "vec_id % 20 = 0")
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain_negatives(usable, 20)


def test_bounds_spare_far_parts(spark, monkeypatch, usable):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 32)
    parts = hard_negatives.in_parts(hard_negatives.whole_vectors(make(spark, usable), 256))
    bounds = hard_negatives.part_bounds(parts)
    asks = parts.filter("vec_id < 60").drop("part").selectExpr("*", "array(cast(0.9 * length * length AS long)) AS lows", f"array({1 << 62}) AS highs")
    sent = hard_negatives.sent_to_parts(asks, bounds).count()
    assert 60 <= sent < 60 * bounds.count() / 2


def test_large_scores_stay_exact():
    a = np.array([[2.0**30 + 1, 3.0], [5.0, -7.0]])
    assert (hard_negatives.integer_products(a, a) == [[(2**30 + 1) ** 2 + 9, 5 * 2**30 - 16], [5 * 2**30 - 16, 74]]).all()


def test_tables_without_usable_vectors(spark, odd):
    for rows in ([], odd[:2]):
        assert hard_negatives.mine_hard_negatives(make(spark, rows), "vec_id % 20 = 0").count() == 0
        assert whitening.whiten(make(spark, rows)).count() == 0
    assert hard_negatives.mine_hard_negatives(make(spark, [(0, [1.0], 1)]), "vec_id % 20 = 0").count() == 0


def test_whitened_rows_equal_a_dense_solution(spark, usable, odd):
    rows = [(i, [float(np.floor(64 * x) + 2**20) for x in v], label) for i, v, label in usable]
    df = make(spark, [*rows, *odd, (None, rows[0][1], 1), (7, rows[7][1], 1)])
    got = whitening.whiten(df, 5).toPandas()
    assert len(got) == 5 * (len(rows) + 2) and got.vec_id.isna().sum() == 5 and (got.vec_id == 7).sum() == 10
    x = np.array([r[1] for r in rows]).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (n * x - total) / n @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    table = got.dropna(subset="vec_id").drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    table = table.loc[[r[0] for r in rows]].to_numpy()
    assert np.abs(np.abs(table) - np.abs(want)).max() < 1e-9 and np.abs(np.abs((table * want).mean(0)) - (want**2).mean(0)).max() < 1e-9
    apart = got.dropna(subset="vec_id").drop_duplicates("vec_id").set_index("vec_id").deviation.loc[[r[0] for r in rows]]
    assert (apart.to_numpy() == ((n * x - total) ** 2).sum(1)).all() and (got.n == n).all()
    assert np.allclose(got.groupby("component").explained.first(), values[::-1][:5] / values.sum(), rtol=1e-12)
    assert got.identity_error.max() < 1e-10


def test_vectors_of_few_dimensions_have_few_components(spark):
    line = make(spark, [(k, [float(k), 2.0 * k, 5.0], 0) for k in range(9)])
    assert [tuple(r) for r in whitening.whiten(line).select("component", "explained").distinct().collect()] == [(1, pytest.approx(1.0))]
    assert whitening.whiten(make(spark, [(k, [1.0, 2.0], 0) for k in range(9)])).count() == 0


@pytest.mark.parametrize("spread", [[1, 1, 1, 1, 1], [9, 4, 4, 4, 0], [5, 5, 3, 1e-9, 0], [2], [3, 3]])
def test_components_of_equal_eigenvalues(spread):
    random = np.random.default_rng(3)
    for turn in (np.eye(len(spread)), np.linalg.qr(random.normal(size=(len(spread),) * 2))[0]):
        a = turn @ np.diag(spread) @ turn.T
        values, axes = whitening.principal_components((a + a.T) / 2, 4)
        assert np.allclose(values, sorted(spread, reverse=True)[: len(values)], atol=1e-12)
        assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12) and np.allclose(a @ axes, axes * values, atol=1e-12)
