import numpy as np
import pytest

from weightwise.llm.whitening import count_above, leading_eigenpairs, run_whitened_embeddings, whitened_components

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def spectrum(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [np.arange(1.0, 31), [3.0] * 5 + [1.0] * 4, [5.0, 5.0 + 1e-9, 5.0 - 1e-9, 2, 0, 0, 0],
                                    [1e-8, 1e-9, 1e8, 1], [0.0] * 4, [7.0]])
def test_eigenpairs_of_known_matrices(values):
    matrix, falling = spectrum(values), np.sort(values)[::-1]
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, len(falling))
    assert found == pytest.approx(falling, abs=1e-12 * max(1, falling[0]))
    assert np.abs(matrix @ vectors.T - vectors.T * found).max() <= 1e-12 * max(1, falling[0])
    assert vectors @ vectors.T == pytest.approx(np.eye(len(vectors)), abs=1e-12)


def test_counts_equal_the_eigenvalues_above():
    draw = np.random.default_rng(3)
    for size in (1, 2, 9, 40):
        matrix = draw.standard_normal((size, size))
        matrix = matrix + matrix.T
        np.fill_diagonal(matrix, 0)  # needs pairs as pivots
        for shift in (-3.0, 0.0, 0.5, 100.0):
            assert count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def brute_force(vectors):
    x = np.floor(64 * np.asarray(vectors, dtype=np.float32).astype(float)).astype(int) + 1_000_000
    n, mean = len(x), x.mean(axis=0)
    values, axes = np.linalg.eigh((x - mean).T @ (x - mean) / n)
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    return deviation, (x - mean) @ axes[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


def test_whole_query_against_brute_force(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").toPandas()
    deviation, whitened, explained = brute_force(table.embedding.tolist())
    found = run_whitened_embeddings(spark, small_dir).toPandas()
    assert len(found) == 32 * len(table) and found.n.eq(len(table)).all() and (found.identity_error < 1e-9).all()
    assert dict(zip(found.vec_id, found.deviation)) == dict(zip(table.vec_id, deviation))
    for component, rows in found.groupby("component"):
        assert rows.explained.iloc[0] == pytest.approx(explained[component - 1])
        got, want = rows.set_index("vec_id").whitened[table.vec_id].to_numpy(), whitened[:, component - 1]
        assert got * np.sign(got @ want) == pytest.approx(want, abs=1e-8)


def test_incomplete_vectors_repeats_and_directions_without_variance(spark):
    rows = [(1, [0.0, 1.0, 2.0], "x", 7), (2, [1.0, 1.0, -2.0], "x", 7), (2, [1.0, 1.0, -2.0], "x", 7), (None, [3.0, 1.0, 0.5], None, None),
            (4, None, "x", 7), (5, [], "x", 7), (6, [0.0, None, 1.0], "x", 7), (7, [0.0, float("nan"), 1.0], "x", 7), (8, [0.0, float("-inf"), 1.0], "x", 7)]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == sorted((i, c) for i in (0, 1, 2, 2) for c in (1, 2, 3))
    assert all((r.whitened is None) == (r.component == 3) and r.n == 4 and r.identity_error < 1e-9 for r in found)
    alone = whitened_components(spark.createDataFrame(rows[:1], SCHEMA)).collect()
    assert [(r.whitened, r.deviation, r.explained, r.identity_error) for r in alone] == [(None, 0, 0.0, None)] * 3
    assert whitened_components(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(Exception, match="differ in length"):
        whitened_components(spark.createDataFrame([(1, [1.0], "x", 1), (2, [1.0, 2.0], "x", 1)], SCHEMA))
