"""Jobs in a session that leaves the number of shuffle partitions to Spark."""

from __future__ import annotations

import datetime as dt

from sellwise.plans import deliveries, history, monthly
from sellwise.session import shuffle_partitions
from sellwise.sources.tables import SELLOUT

VALID = "regionid string, accountid string, product string, yearweek string, qty double, loaded_at timestamp"
DELIVERY = ("R", "A", "P", "201610", 5.0, dt.datetime(2016, 3, 15))
DELIVERED = ("R", "A", "P", "201610", "5", dt.datetime(2016, 3, 15))


def test_unset_partitions_are_those_of_spark(plain):
    assert shuffle_partitions(plain) == int(plain.conf.get("spark.sql.shuffle.partitions")) > 0


def test_history(plain, scratch):
    assert history.merge_history(plain, f"{scratch}/table", plain.createDataFrame([DELIVERY], VALID)).count() == 1


def test_monthly_loads(plain, scratch):
    log = monthly.merge_months(plain.createDataFrame([DELIVERED], SELLOUT), f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/log")
    assert [r.month for r in log.collect()] == ["2016-03"]


def test_merge_into_current_table(plain, scratch):
    assert deliveries.upsert(plain, f"{scratch}/table", plain.createDataFrame([DELIVERY], VALID)).count() == 1
