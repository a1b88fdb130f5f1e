"""Approximate distinct counts and quantiles against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sellwise.functions import parse_number
from sellwise.plans import sellout
from sellwise.sources.tables import read_table


def test_accounts_per_region_within_tolerance(spark, medium):
    approx = {r.regionid: r.accounts for r in sellout.approx_accounts_per_region(spark, medium).collect()}
    exact = {
        r.regionid: r.n
        for r in read_table(spark, medium, "sellout").groupBy("regionid").agg(F.count_distinct("accountid").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_quantile_ranks(spark, medium):
    got = {r.product: (r.p50, r.p95) for r in sellout.approx_qty_quantiles(spark, medium).collect()}
    values = (
        read_table(spark, medium, "sellout")
        .select("product", parse_number("qty").alias("q"))
        .where(F.col("q").isNotNull())
        .groupBy("product")
        .agg(F.sort_array(F.collect_list("q")).alias("v"))
        .collect()
    )
    assert len(values) > 0
    for r in values:
        p50, p95 = got[r.product]
        assert p50 <= p95
        n = len(r.v)
        for q, answer in ((0.5, p50), (0.95, p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(r.v) if x == answer]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
