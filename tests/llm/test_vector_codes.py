"""Vector codes against a comparison with all codebook entries."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidemass.llm import vector_codes

VECTORS = "vec_id long, label int, embedding array<float>, code string"


@pytest.mark.parametrize("scale", [40, 1 << 26])
def test_nearest_entry(scale):
    """Ties, repeated entries and numbers too large for fast sums."""
    rng = np.random.default_rng(2)
    entries = np.concatenate([rng.integers(-scale, scale, (200, 3)), np.zeros((5, 3), np.int64), rng.integers(-2, 3, (51, 3))])
    queries = np.concatenate([rng.integers(-scale, scale, (3000, 3)), rng.integers(-3, 4, (500, 3)), entries])
    apart = ((queries[:, None] - entries[None]) ** 2).sum(2)
    found, distance = vector_codes.nearest(vector_codes.build(entries), entries, queries)
    assert (found == apart.argmin(1)).all()
    assert (distance == apart.min(1)).all()


def test_codes_and_codebooks(spark):
    rng = np.random.default_rng(4)
    rows = [(i, i % 3 or None, [float(x) for x in rng.normal(0, 0.3, 8)], "x") for i in range(700)]
    rows += [(700 + i, 1, rows[5][2], "x") for i in range(300)]
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] * 8, [1e30] * 8, [0.5] * 4, [0.5] * 7]
    given = spark.createDataFrame(rows + [(2000 + i, 1, x, "x") for i, x in enumerate(odd)], VECTORS).repartition(5)
    found = {row.vec_id: row for row in vector_codes.compress(given).collect()}
    assert found.keys() == {row[0] for row in rows}

    whole = np.floor(np.array([row[2] for row in rows], dtype=np.float32).astype(float) * 1024).astype(np.int64)
    parts = np.split(whole, 4, axis=1)
    books = [part[:256].copy() for part in parts]
    apart = lambda k: ((parts[k][:, None] - books[k][None]) ** 2).sum(2)
    for _ in range(4):
        for k, book in enumerate(books):
            own = apart(k).argmin(1)
            for entry in set(own.tolist()):
                members = parts[k][own == entry]
                book[entry] = members.sum(0) // len(members)
    codes = np.stack([apart(k).argmin(1) for k in range(4)], 1)
    errors = sum(apart(k).min(1) for k in range(4))
    labels: dict = {}
    for row, error in zip(rows, errors.tolist(), strict=True):
        labels[row[1]] = labels.get(row[1], 0) + error
    for row, code, error in zip(rows, codes.tolist(), errors.tolist(), strict=True):
        assert tuple(found[row[0]])[1:] == (bytes(code).hex(), error, labels[row[1]], vector_codes.digest(books))


def test_few_or_no_vectors(spark):
    assert vector_codes.compress(spark.createDataFrame([], VECTORS)).count() == 0
    same = [(1, None, [0.25] * 4, "x"), (1, None, [0.25] * 4, "x")]
    assert [(row.code, row.error) for row in vector_codes.compress(spark.createDataFrame(same, VECTORS)).collect()] == [("00000000", 0)] * 2
