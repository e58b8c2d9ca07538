"""Keyed tables: newest row wins, replays are skipped, failures leave the old state."""

from __future__ import annotations

import glob
import os

import pytest

from lmframe.sources.keyed import KeyedSpec, KeyedTable, latest_per_key

SPEC = KeyedSpec(keys=("k",), order=("v",), schema_ddl="k long, v long, note string")


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k long, v long, note string")


def _files(path):
    return glob.glob(f"{path}/data/*/*.parquet")


def test_newest_wins_whatever_the_arrival_order(spark, workdir):
    table = KeyedTable.create(spark, f"{workdir}/t", SPEC)
    assert table.read().count() == 0
    table.merge(_rows(spark, [(1, 5, "five"), (2, 1, "one"), (1, 3, "three")]), batch_id=1)
    table.merge(_rows(spark, [(1, 4, "late"), (3, 9, "new")]), batch_id=2)
    assert not table.merge(_rows(spark, [(1, 99, "replayed")]), batch_id=2)
    got = {r.k: (r.v, r.note) for r in table.read().collect()}
    assert got == {1: (5, "five"), 2: (1, "one"), 3: (9, "new")}
    reopened = KeyedTable.open(spark, f"{workdir}/t")
    assert reopened.spec == SPEC and reopened.is_applied(1) and not reopened.is_applied(3)


def test_tables_not_made_here_are_never_dropped(spark, workdir):
    table = KeyedTable.create(spark, f"{workdir}/t", SPEC)
    table.merge(_rows(spark, [(1, 1, "x")]))
    other = KeyedTable.open(spark, f"{workdir}/t")
    table.drop()
    assert not os.path.exists(f"{workdir}/t")
    with pytest.raises(PermissionError):
        other.drop()
    with pytest.raises(FileNotFoundError):
        KeyedTable.open(spark, f"{workdir}/t")


def test_a_merge_that_fails_leaves_the_old_state(spark, workdir, monkeypatch):
    table = KeyedTable.create(spark, f"{workdir}/t", SPEC)
    table.merge(_rows(spark, [(k, 1, "old") for k in range(50)]), batch_id=1)
    new = _rows(spark, [(k, 2, "new") for k in range(40, 60)])
    with monkeypatch.context() as broken:
        broken.setattr(KeyedTable, "_commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(new, batch_id=2)
    assert {(r.k, r.note) for r in table.read().collect()} == {(k, "old") for k in range(50)}
    assert table.merge(new, batch_id=2) and not table.merge(new, batch_id=2)
    want = {(k, "old" if k < 40 else "new") for k in range(60)}
    assert {(r.k, r.note) for r in table.read().collect()} == want
    table.merge(_rows(spark, [(99, 1, "x")]))
    # The current state and the one before it are left; those before were removed.
    assert len({os.path.dirname(f) for f in _files(f"{workdir}/t")}) == 2
    assert table.read().count() == 61


def test_maps_are_compared_by_their_entries(spark):
    rows = spark.sql("SELECT 1 AS k, map('b', 1, 'a', 2) AS m UNION ALL SELECT 1, map('a', 3) UNION ALL SELECT 1, null")
    assert [r.m for r in latest_per_key(rows, ("k",), (), ["k", "m"]).collect()] == [{"a": 3}]
