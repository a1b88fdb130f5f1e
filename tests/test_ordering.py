"""Sorted jobs return rows in the promised order (code-point text order,
stated null placement), and top-k jobs in theirs."""

from __future__ import annotations

import os

from sellwise.plans import sellout, volume


def _asc_nulls_first(v):
    return (0, "") if v is None else (1, v)


def _desc_nulls_last_key(v):
    # Sorting ascending on this key gives descending text with nulls last.
    return (1, "") if v is None else (0, tuple(-ord(ch) for ch in v) + (1,))


def test_sorted_sellout_order(spark, data_root):
    rows = sellout.sorted_sellout(spark, os.path.join(data_root, "odd")).collect()
    keys = [tuple(_asc_nulls_first(r[c]) for c in ("regionid", "product", "yearweek")) for r in rows]
    assert keys == sorted(keys)
    if any(r.regionid is None for r in rows):
        assert rows[0].regionid is None


def test_mixed_sort_order(spark, data_root):
    rows = sellout.mixed_sort(spark, os.path.join(data_root, "odd")).collect()
    keys = [
        (_asc_nulls_first(r.regionid), _desc_nulls_last_key(r.product), _asc_nulls_first(r.yearweek))
        for r in rows
    ]
    assert keys == sorted(keys)


def test_top_volume_rows_order(spark, data_root):
    rows = volume.top_volume_rows(spark, os.path.join(data_root, "odd")).collect()
    assert len(rows) == 20
    vols = [r.volume for r in rows]
    assert vols == sorted(vols, reverse=True)
