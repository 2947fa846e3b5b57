import numpy as np
import pytest

from txnwatch.llm.whitening import whitened_vectors

SCHEMA = "vec_id bigint, embedding array<float>, weight string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "made up") for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors, weighted):
    """Means, covariance and whitened coordinates in one process."""
    x = [tuple(int(np.floor(256 * float(np.float32(c)))) for c in v) for v in vectors]
    fit = np.array(x if weighted else sorted(set(x)))
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh((fit - total / n).T @ (fit - total / n) / n)
    out = {}
    for i, row in enumerate(np.array(x)):
        for k in range(min(4, len(values))):
            z = (row - total / n) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
            out[i, k + 1] = (n, int(((n * row - total) ** 2).sum()), abs(z), values[-1 - k] / values.sum())
    return out


@pytest.mark.parametrize("weighted", [False, True])
def test_whitening_equals_one_process(spark, weighted):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(60, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]).tolist()
    vectors += [vectors[0]] * 40 + vectors[5:15]
    rows = whitened_vectors(table(spark, vectors), weighted=weighted).collect()
    want = expected(vectors, weighted)
    assert sorted((r["vec_id"], r["component"]) for r in rows) == sorted(want)
    signs = {}
    for r in rows:
        n, deviation, size, share = want[r["vec_id"], r["component"]]
        assert (r["n"], r["deviation"]) == (n, deviation)
        assert abs(r["whitened"]) == pytest.approx(size, abs=1e-9) and r["explained"] == pytest.approx(share, rel=1e-9)
        assert r["identity_error"] < 1e-9
        signs.setdefault((r["vec_id"] in (0, *range(60, 100)), r["component"]), set()).add(np.sign(r["whitened"]))
    assert all(len(signs[True, k]) == 1 for k in range(1, 5))


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0], [0.0, 1.0], None, [], [None, 1.0], [nan, 1.0], [inf, 1.0], [0.0, 0.0], [-0.0, 0.0], [1.0, 2.0, 3.0]]
    rows = whitened_vectors(table(spark, vectors)).collect()
    assert {r["vec_id"] for r in rows} == {0, 1, 7, 8} and {r["component"] for r in rows} == {1, 2}
    assert rows[0]["n"] == 3


def test_without_variance_and_without_rows(spark):
    assert whitened_vectors(table(spark, [])).count() == 0 and whitened_vectors(table(spark, [None])).count() == 0
    rows = whitened_vectors(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(rows) == 6 and all(r["whitened"] is None and r["deviation"] == 0 and r["n"] == 1 for r in rows)


def test_deviations_beyond_double_precision_are_exact(spark):
    vectors = [[float(2**21 + i), 1.0] for i in range(3)]
    assert {r["vec_id"]: r["deviation"] for r in whitened_vectors(table(spark, vectors)).collect()} == {
        k: v[1] for (k, _), v in expected(vectors, False).items()}
