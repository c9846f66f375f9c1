"""Nearest neighbours against comparing all pairs; all vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import nearest_vectors
from orderflow.llm.nearest_vectors import hilbert_keys, nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def all_pairs(rows, asked, k):
    good = [(i, np.array(v, np.float64)) for i, v in rows
            if i is not None and v is not None and len(v) == 12 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    out = {}
    for i, v in good:
        if asked(i):
            near = sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for j, w in good if j != i)[:k]
            out.update({(i, rank): (j, pytest.approx(d, abs=1e-9)) for rank, (d, j) in enumerate(near, 1)})
    return out


def test_curve_visits_every_cell_and_steps_to_neighbours():
    for axes, bits in ((1, 4), (2, 3), (3, 3), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_neighbours_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "WINDOW", 32)
    monkeypatch.setattr(nearest_vectors, "GROUP_ROWS", 128)
    monkeypatch.setattr(nearest_vectors, "QUERY_BLOCK", 16)
    pick = np.random.default_rng(5)
    spread, dense = pick.standard_normal((400, 12)), pick.standard_normal((400, 2)) @ pick.standard_normal((2, 12))
    vectors = [*spread.astype(np.float32).tolist(), *dense.astype(np.float32).tolist(), *[[1.0] * 12] * 300]
    vectors += [None, [], [0.0] * 12, [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [float("inf")] * 12, [1.0] * 5]
    rows = list(enumerate(vectors)) + [(None, [2.0] * 12)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, 7).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == all_pairs(rows, lambda i: i % 20 == 0, 7)


def test_few_vectors(spark):
    three = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.0, 1.0], ""), (2, [1.0, 1.0], "")], SCHEMA)
    found = nearest_neighbours(three, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 2), (2, 1)]
    assert nearest_neighbours(three.limit(1), F.lit(True)).count() == 0
    assert nearest_neighbours(three.limit(0), F.lit(True)).count() == 0
