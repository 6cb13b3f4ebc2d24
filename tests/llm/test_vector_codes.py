"""Vector codes against k-means that compares each part with every entry."""

import hashlib

import numpy as np
import pytest

from pricevault.llm.vector_codes import NeighbourLists, compress_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def plain(rows, parts, entries):
    """vec_id -> (code, error, label_error, digest) by comparing everything."""
    ids = [r[0] for r in rows]
    points = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64).reshape(len(rows), parts, -1)
    books = points[np.argsort(ids)[:entries]].transpose(1, 0, 2).copy()
    for step in range(3):
        apart = ((points[:, :, None] - books[None]) ** 2).sum(-1)
        codes = apart.argmin(2)
        for part, entry in np.ndindex(*books.shape[:2]) if step < 2 else ():
            mine = points[codes[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(0) // len(mine)
    error = apart.min(2).sum(1)
    labels = {}
    for r, e in zip(rows, error, strict=True):
        labels[r[2]] = labels.get(r[2], 0) + int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return {r[0]: ("".join(f"{c:02x}" for c in codes[i]), int(error[i]), labels[r[2]], digest) for i, r in enumerate(rows)}


@pytest.mark.parametrize("spread", [1.0, 0.004])  # the small one gives many ties
def test_codes_equal_plain_k_means(spark, spread):
    rng = np.random.default_rng(3)
    good = [(i * 3, rng.normal(size=8).__mul__(spread).tolist(), [None, 1, 2][i % 3]) for i in range(150)]
    bad = [(1, None, 1), (2, [0.5] * 7 + [None], 1), (4, [float("nan")] * 8, 2), (5, [1.0] * 7 + [float("inf")], None), (7, [], 1)]
    df = spark.createDataFrame([(*r, "x") for r in good + bad], SCHEMA).repartition(5)
    got = {r["vec_id"]: (r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) for r in compress_vectors(df, 4, 10).collect()}
    assert got == plain(good, 4, 10)


def test_few_repeated_huge_and_no_vectors(spark):
    rows = [(1, [1e30, -1e30], 5, "x"), (1, [1e30, -1e30], 5, "x"), (2, [0.0, 0.0], 5, "x"), (3, [0.0] * 4, 5, "x")]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in got) == [(1, "0000", 0), (1, "0000", 0), (2, "0101", 0)]
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_search_finds_the_nearest_entry():
    rng = np.random.default_rng(1)
    for spread in (2, 50, 5000):
        points, entries = rng.integers(-spread, spread + 1, (9000, 3)), rng.integers(-spread, spread + 1, (64, 3))
        apart = ((points[:, None] - entries[None]) ** 2).sum(-1)
        found, far = NeighbourLists(entries).nearest(points)
        assert (found == apart.argmin(1)).all() and (far == apart.min(1)).all()
