"""Whitening against a direct computation. All vectors are made up."""

import numpy as np

from tranchebook.llm.whitening import whiten_vectors


def whitened(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    return whiten_vectors(df.repartition(5), **options).collect()


def test_whitening_equals_direct_computation(spark):
    rng = np.random.default_rng(3)
    spread = np.diag([9, 5, 3, 2, 1, 0.5]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    vectors = rng.normal(size=(300, 6)) @ spread + 2
    # Copies, also one that is equal on the grid only, teach once.
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), None) for i in range(200)]
    grid = np.floor(256 * vectors)
    rows.append((2000, (grid[1] / 256 + 0.001).tolist(), None))
    odd = [(None, None, None), (3000, [], None), (3001, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (3002, [float("nan")] * 6, None),
           (3003, [float("inf")] * 6, None)]
    got = whitened(spark, rows + odd)
    distinct = np.unique(grid, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 4 * len(rows)
    assert {r.n for r in got} == {n}
    assert {r.identity_error < 1e-12 for r in got} == {True}
    by_row = {(r.vec_id, r.component): r for r in got}
    sums = distinct.sum(axis=0).astype(int)
    for k in range(1, 5):
        value, direction = values[-k], directions[:, -k]
        want = (grid - mean) @ direction / np.sqrt(value)
        have = np.array([by_row[i, k].whitened for i in range(300)])
        assert np.allclose(have, want, atol=1e-9) or np.allclose(have, -want, atol=1e-9)
        assert abs(by_row[0, k].explained - value / values.sum()) < 1e-12
        assert by_row[1000, k].whitened == by_row[0, k].whitened
        assert by_row[2000, k].whitened == by_row[1, k].whitened
    for i in range(300):
        assert by_row[i, 1].deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(grid[i], sums, strict=True))


def test_vectors_without_full_rank(spark):
    rng = np.random.default_rng(4)
    line = rng.normal(size=(50, 1)) * [[1.0, 2.0, 0.0, -1.0]]
    got = whitened(spark, [(i, (np.round(8 * v) / 8).tolist(), None) for i, v in enumerate(line)])
    assert {r.identity_error < 1e-9 for r in got} == {True}
    assert whitened(spark, [(1, [1.0, 2.0], None), (1, [1.0, 2.0], None)]) == []
    assert whitened(spark, []) == []


def test_large_entries_stay_exact(spark):
    got = whitened(spark, [(1, [1e15, 0.0], None), (2, [0.0, 1.0], None), (3, [5.0, 1e-3], None)], components=1)
    rows = np.array([[256 * 10 ** 15, 0], [0, 256], [1280, 0]], object)
    want = {i + 1: int(((3 * r - rows.sum(axis=0)) ** 2).sum()) for i, r in enumerate(rows)}
    assert {r.vec_id: r.deviation for r in got} == {i: x if x < 2 ** 63 else None for i, x in want.items()}
    small = whitened(spark, [(1, [1e6, 0.0], None), (2, [0.0, 1.0], None)], components=1)
    assert {r.deviation for r in small} == {(256 * 10 ** 6) ** 2 + 256 ** 2}
