import hashlib

import numpy as np
import pytest

from weightwise.llm import vector_codes
from weightwise.llm.vector_codes import compressed_vectors, hilbert_order, possible_entries, run_compressed_embeddings

SCHEMA = "vec_id long, embedding array<float>, label string, code string, error int, part int"


def brute_force(ids, vectors, labels):
    """All rounds by comparing every part with every entry."""
    x = np.floor(1024 * np.asarray(vectors, np.float32).astype(float)).astype(int)
    parts = x.reshape(len(x), 4, -1).transpose(1, 0, 2)
    books = parts[:, np.argsort(ids)[:256]].copy()
    for step in range(5):
        far = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        if step < 4:
            for part in range(4):
                for entry in set(codes[part].tolist()):
                    books[part, entry] = parts[part, codes[part] == entry].sum(axis=0) // (codes[part] == entry).sum()
    errors = far.min(axis=2).sum(axis=0)
    by_label = {label: sum(e for e, other in zip(errors, labels) if other == label) for label in set(labels)}
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    return {i: ("".join(f"{c:02x}" for c in codes[:, at]), errors[at], by_label[labels[at]], digest) for at, i in enumerate(ids)}


@pytest.mark.parametrize("block", [8, 128])
def test_whole_query_against_brute_force(spark, medium_dir, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", block)
    table = spark.read.parquet(f"{medium_dir}/embeddings.parquet").toPandas()
    want = brute_force(table.vec_id.tolist(), table.embedding.tolist(), table.label.tolist())
    assert {r[0]: tuple(r[1:]) for r in run_compressed_embeddings(spark, medium_dir).collect()} == want


def test_nulls_ties_repeats_and_few_rows(spark):
    whole = [(3, [0.0, 0.0, 1.0, 1.0], "a"), (1, [1.0, 0.0, 1.0, 1.0], None), (2, [0.5, 0.0, -1.0, 4000.0], None), (9, [0.5, 0.0, -1.0, 4000.0], "a")]
    odd = [(4, None, "a"), (5, [], "a"), (6, [1.0, None, 0.0, 0.0], "a"), (7, [1.0, float("nan"), 0.0, 0.0], "a")]
    df = spark.createDataFrame([(*row, "x", 1, 2) for row in whole + odd], SCHEMA)
    want = brute_force(*map(list, zip(*whole)))
    assert {r[0]: tuple(r[1:]) for r in compressed_vectors(df).collect()} == want
    repeated = compressed_vectors(df.unionByName(df)).collect()
    assert len(repeated) == 8 and {r.error for r in repeated} == {0}
    assert compressed_vectors(df.limit(0)).collect() == []
    with pytest.raises(Exception, match="equal parts|reshape"):
        compressed_vectors(spark.createDataFrame([(1, [1.0, 2.0, 3.0], "a", "x", 1, 2)], SCHEMA))


@pytest.mark.parametrize("dims,side", [(2, 8), (3, 4), (4, 2)])
def test_the_curve_moves_to_a_neighbour_each_time(dims, side):
    grid = np.stack(np.meshgrid(*[np.arange(side)] * dims), axis=-1).reshape(-1, dims)
    bits = min(16, 63 // dims)
    cells = np.vstack([grid * ((1 << bits) // side)])
    cells = np.vstack([cells, np.full(dims, (1 << bits) - 1)])  # the range is the whole cube, so that cells keep their places
    order = hilbert_order(cells)
    path = grid[order[order < len(grid)]]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_no_entry_that_is_nearest_to_some_row_is_passed_over():
    draw = np.random.default_rng(5)
    for spread in (1, 20, 500):
        rows, entries = draw.integers(-spread, spread, (200, 16, 4)), draw.integers(-300, 300, (40, 4))
        possible = possible_entries(rows.min(axis=1), rows.max(axis=1), entries)
        far = ((rows[:, :, None] - entries) ** 2).sum(axis=3)
        assert np.take_along_axis(possible, far.argmin(axis=2), axis=1).all()
