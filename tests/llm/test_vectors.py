"""Whitening and nearest neighbours against plain numpy. All vectors are made up for the tests."""

import numpy as np
import pytest

from ballotflow.llm import posting_lists, whitening

SCHEMA = "vec_id long, embedding array<double>, list string, whitened int, rank int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "own", 1, 2) for i, v in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(2)
    made = draw.standard_normal((900, 12)) * np.r_[4.0, 3.0, np.ones(10)]
    made[600:800] = made[5]  # a large group of copies
    odd = [(2000, None), (2001, []), (2002, [None] * 12), (2003, [float("nan")] * 12), (2004, [float("inf")] + [0.0] * 11), (2005, [1.0, 2.0]), (2006, [0.0] * 12)]
    return [(i, v.tolist()) for i, v in enumerate(made)] + odd + [(7, made[7].tolist())]


def complete(rows, length=12):
    return [(i, v) for i, v in rows if v and len(v) == length and all(x is not None and np.isfinite(x) for x in v)]


def test_whitened_vectors_match_eigenvectors(spark, rows):
    own = complete(rows)
    codes = np.floor(1024 * np.array([v for _, v in own])).astype(np.int64)
    n, sums = len(codes), codes.sum(axis=0)
    fitted = whitening.fit(table(spark, rows))
    assert fitted.n == n and fitted.sums == sums.tolist()
    centred = codes - sums / n
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    np.testing.assert_allclose(fitted.variances, variances[::-1][:8], rtol=1e-10)
    assert fitted.total == pytest.approx(variances.sum())
    turn = components[:, ::-1][:, :8]
    turn = turn * np.sign((turn * fitted.components).sum(axis=0)) / np.sqrt(fitted.variances)
    found = whitening.whiten(table(spark, rows), fitted)
    got = sorted((r.vec_id, int(r.exact_deviation), *r.whitened) for r in found.collect())
    deviations = ((n * codes - sums) ** 2).sum(axis=1).tolist()
    expected = sorted((i, d, *w) for (i, _), d, w in zip(own, deviations, centred @ turn, strict=True))
    np.testing.assert_allclose(np.array(got, float), np.array(expected, float), rtol=1e-8, atol=1e-9)
    assert [x[:2] for x in got] == [x[:2] for x in expected]
    assert whitening.identity_error(found, n, 8) < 1e-9


def test_deviation_beyond_64_bits_is_exact(spark):
    values = [[2.0**29, 1.0], [-(2.0**29), 5.0], [2.0**28, 0.5]] * 40
    codes = [[int(1024 * x) for x in v] for v in values]
    sums = [sum(x) for x in zip(*codes, strict=True)]
    rows = table(spark, list(enumerate(values)))
    got = {r.vec_id: int(r.exact_deviation) for r in whitening.whiten(rows, whitening.fit(rows)).collect()}
    assert got == {i: sum((120 * x - s) ** 2 for x, s in zip(c, sums, strict=True)) for i, c in enumerate(codes)}
    assert max(got.values()) > 2**64


@pytest.mark.parametrize("values", [np.diag(np.arange(40.0)), np.eye(40), np.outer(np.arange(30.0), np.ones(40)), np.random.default_rng(1).standard_normal((90, 40))])
def test_bidiagonalisation_finds_the_largest_singular_values(values):
    found, vectors = whitening.bidiagonalise(lambda w: values.T @ (values @ w), 40, 5, block=6)
    np.testing.assert_allclose(found, np.linalg.svd(values, compute_uv=False)[:len(found)], atol=1e-8)
    np.testing.assert_allclose(values.T @ (values @ vectors), vectors * found**2, atol=1e-7 * found[0] ** 2)


def test_rows_that_do_not_differ_have_no_components(spark):
    assert whitening.fit(table(spark, [])) is None
    assert len(whitening.fit(table(spark, [(1, [1.0, 2.0])] * 5)).variances) == 0


def test_registered_whitening_has_every_column(spark, data_dir):
    found = whitening.whitened_vectors(spark, f"{data_dir}/odd")
    assert found.columns[:7] == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = found.collect()
    assert len(rows) == 8 * rows[0].n and rows[0].identity_error < 1e-6 and all(int(r.exact_deviation) == r.deviation for r in rows)


def brute_force(rows, asked, k):
    rows = [(i, v) for i, v in complete(rows) if any(v)]
    ids, values = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for i, v in rows:
        if i in asked:
            near = {}
            for other, apart in zip(ids.tolist(), np.sqrt(((values - v) ** 2).sum(axis=1)).tolist(), strict=True):
                if other != i:
                    near[other] = min(apart, near.get(other, np.inf))
            out[i] = sorted((x, other) for other, x in near.items())[:k]
    return out


@pytest.mark.parametrize(("recall", "least"), [(1.0, 1.0), (0.9, 0.85)])
def test_nearest_neighbours_reach_the_wanted_recall(spark, rows, recall, least):
    vectors = table(spark, rows)
    asked = {*range(0, 900, 9), 7, *range(2000, 2007)}
    got = posting_lists.nearest_neighbours(vectors, vectors.where(vectors.vec_id.isin(*asked)), k=5, recall=recall, list_rows=40, piece_rows=50)
    expected, found = brute_force(rows, asked, 5), {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    assert found.keys() == expected.keys()
    assert np.mean([x in found[i] for i, near in expected.items() for x in near]) >= least
    assert all(len(x) == 5 and x == sorted(x) for x in found.values())


def test_few_rows_and_none(spark):
    few = table(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None)])
    assert [tuple(r)[:3] for r in posting_lists.nearest_neighbours(few, few.where("vec_id = 1")).collect()] == [(1, 1, 2)]
    assert posting_lists.nearest_neighbours(few, few.where("vec_id = 3")).count() == 0
    assert posting_lists.nearest_neighbours(few.where("vec_id = 3"), few).count() == 0


def test_registered_search_asks_for_every_hundredth_vector(spark, data_dir):
    found = posting_lists.near_vectors(spark, f"{data_dir}/odd")
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    rows = found.collect()
    assert rows and all(r.query_id % 100 == 0 and r.query_id != r.vec_id and 1 <= r.rank <= 10 for r in rows)
