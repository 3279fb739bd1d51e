"""Requests that wait for one another, and inputs at the edge of the shop's rules."""

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bazaar.functions import groups
from bazaar.functions import json as J


def test_small_groups_are_decided_together(spark, monkeypatch):
    """300 pairs of linked requests are too many for one pass, but need no call each."""
    monkeypatch.setattr(groups, "ONE_PASS", 100)
    rows = spark.createDataFrame([(i, str(i // 2)) for i in range(600)], "seq long, key string")
    found = groups.decide(rows.select("seq"), lambda: rows, lambda part: pd.DataFrame({"seq": part["seq"], "call": part["seq"].min()}), "seq long, call long")
    calls = {r.seq: r.call for r in found.collect()}
    assert len(calls) == 600 and len(set(calls.values())) == 1


def test_money_is_rounded_once(spark):
    doc = spark.createDataFrame([('{"price": "1.00499999999999"}',)], "body string").select(F.parse_json("body").alias("doc"))
    assert doc.select(F.round(J.decimal("doc", "price"), 2)).first()[0] == Decimal("1.00")
