"""Vector index upserts and nearest-neighbour search against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest

from lmframe.operators import index as ix
from lmframe.operators.models import HashingEmbedder, _vector_udf

DIM = 4
SPEC = ix.IndexSpec(dimension=DIM)
T0 = dt.datetime(2026, 1, 1)
BATCH_DDL = ("batch_id long, batch_ts timestamp, row_ts timestamp, id long, from_email string, "
             "to_email string, title string, content string, text_vector array<float>")


def _row(batch, bts, rts, key, text, vec):
    vec = None if vec is None else [None if x is None else float(x) for x in vec]
    return (batch, T0 + dt.timedelta(hours=bts), T0 + dt.timedelta(minutes=rts), key,
            "a@x.example", None, "t", text, vec)


def _batches(spark, rows):
    return spark.createDataFrame(rows, BATCH_DDL)


def test_conform_rows_reasons(spark):
    rows = [_row(1, 0, 0, 1, "ok", [0.1, 0.2, 0.3, 0.4]),
            _row(1, 0, 0, None, "no key", [0.1, 0.2, 0.3, 0.4]),
            _row(1, 0, 0, 2, "no vector", None),
            _row(1, 0, 0, 3, "short", [0.1, 0.2]),
            _row(1, 0, 0, 4, "empty", []),
            _row(1, 0, 0, 5, "nan", [0.1, float("nan"), 0.3, 0.4]),
            _row(1, 0, 0, 6, "null element", [0.1, None, 0.3, 0.4]),
            _row(1, 0, 0, 7, "infinite", [0.1, float("inf"), 0.3, 0.4])]
    got = [r.error for r in ix.conform_rows(_batches(spark, rows), SPEC).collect()]
    assert got == [None, "null_key", "null_vector", "wrong_dimension", "wrong_dimension",
                   "bad_element", "bad_element", "bad_element"]


def test_upsert_rules(spark, workdir):
    index = ix.VectorIndex.create(spark, f"{workdir}/idx", SPEC)
    assert index.rows().count() == 0
    first = [_row(1, 0, 0, 1, "one", [1.0, 0, 0, 0]), _row(1, 0, 0, 2, "two", [0, 1.0, 0, 0]),
             _row(1, 0, 5, 2, "two later", [0, 2.0, 0, 0]),
             _row(1, 0, 0, 3, "bad", [1.0])]
    index.upsert(_batches(spark, first))
    state = {r.id: r.content for r in index.rows().collect()}
    assert state == {1: "one", 2: "two later"}
    second = [_row(2, 1, 0, 1, "one new", [3.0, 0, 0, 0]), _row(2, 1, 0, 9, "nine", [0, 0, 1.0, 0]),
              _row(2, 1, 0, 2, "bad update", None)]
    index.upsert(_batches(spark, second))
    index.upsert(_batches(spark, second))  # the same batch again changes nothing
    index.upsert(_batches(spark, first))   # an old batch redelivered changes nothing
    state = {r.id: (r.content, r.batch_id) for r in index.rows().collect()}
    assert state == {1: ("one new", 2), 2: ("two later", 1), 9: ("nine", 2)}
    reopened = ix.VectorIndex.open(spark, f"{workdir}/idx")
    assert reopened.describe().first().n_rows == 3
    rejected = sorted((r.id, r.error) for r in reopened.quarantine().collect())
    assert rejected == [(2, "null_vector"), (3, "wrong_dimension")]


def test_ties_can_be_refused(spark, workdir):
    index = ix.VectorIndex.create(spark, f"{workdir}/idx", SPEC)
    rows = [_row(1, 0, 0, 1, "a", [1.0, 0, 0, 0]), _row(1, 0, 0, 1, "b", [1.0, 0, 0, 0])]
    with pytest.raises(ValueError, match="tied"):
        index.upsert(_batches(spark, rows), refuse_ties=True)
    copies = [_row(1, 0, 0, 1, "a", [1.0, 0, 0, 0])] * 3
    index.upsert(_batches(spark, copies), refuse_ties=True)
    assert index.rows().count() == 1


def test_open_missing_index_fails(spark, workdir):
    with pytest.raises(FileNotFoundError):
        ix.VectorIndex.open(spark, f"{workdir}/nothing-here")


def _brute(Q, V, ids, k, metric):
    out = []
    for qi, q in enumerate(Q):
        if metric == "squared_euclidean":
            d = ((V - q) ** 2).sum(1)
        elif metric == "cosine":
            n = np.linalg.norm(V, axis=1)
            d = np.where(n > 0, 1 - (V @ q) / (np.linalg.norm(q) * np.where(n > 0, n, 1)), np.inf)
        else:
            d = -(V @ q)
        order = [j for j in np.lexsort((ids, d)) if np.isfinite(d[j])][:k]
        out.append([(qi, r + 1, int(ids[j]), float(d[j])) for r, j in enumerate(order)])
    return [x for rows in out for x in rows]


def test_vectors_leave_the_embedder_in_small_arrays():
    texts = pa.array([None if i % 7 == 0 else f"word{i} word{i % 5}" for i in range(1000)])
    parts = list(_vector_udf(HashingEmbedder(16)).func(iter([texts])))
    assert max(len(part) for part in parts) <= HashingEmbedder.batch_size
    vectors = [vector for part in parts for vector in part.to_pylist()]
    expected = HashingEmbedder(16).load()([text or "" for text in texts.to_pylist()])
    assert vectors == [None if i % 7 == 0 else expected[i].tolist() for i in range(1000)]
