"""Published rates are brought in line with a recalculation, once."""

from __future__ import annotations

import math
import tempfile

from quorate.operators.restatement import RATE_KEYS, restate
from quorate.plans.rates import rate_cycles_batch
from quorate.sinks.bucketed_table import BucketedTable
from quorate.streaming.jobs import RATES_SCHEMA, rate_restatement


def test_each_kind_of_change(spark):
    nan, inf = math.nan, math.inf
    old = [("B", 100, "same", 1.0, 2.0), ("B", 100, "close", 1.0, 2.0), ("B", 100, "bid", 1.0, 2.0), ("B", 200, "gone", 1.0, 2.0),
           ("B", 200, "nan", nan, nan), ("B", 200, "was nan", nan, 2.0), ("B", 200, "inf", inf, 2.0)]
    new = [("B", 100, "same", 1.0, 2.0), ("B", 100, "close", 1.0 + 1e-10, 2.0), ("B", 100, "bid", 1.1, 2.0), ("C", 200, "gone", 1.0, 2.0),
           ("B", 200, "nan", nan, nan), ("B", 200, "was nan", 1.0, 2.0), ("B", 200, "inf", 5.0, 2.0)]
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="rates-"), RATES_SCHEMA, RATE_KEYS, buckets=4)
    table.replace(0, range(4), spark.createDataFrame(old, RATES_SCHEMA))
    recalculated = spark.createDataFrame(new, RATES_SCHEMA)
    changes = {(r.book, r.rate_name): (r.change, r.old_ask, r.ask) for r in restate(table, recalculated).collect()}
    assert changes == {
        ("B", "bid"): ("UPDATE", 2.0, 2.0), ("B", "was nan"): ("UPDATE", 2.0, 2.0), ("B", "inf"): ("UPDATE", 2.0, 2.0),
        ("B", "gone"): ("WITHDRAW", 2.0, None), ("C", "gone"): ("INSERT", None, 2.0),
    }
    assert restate(table, recalculated).count() == 0
    assert {r[:3] for r in table.read().collect()} == {r[:3] for r in new}


def test_a_second_run_finds_nothing_left(spark, small):
    root = tempfile.mkdtemp(prefix="rates-")
    assert rate_restatement(spark, small, root).count() > 0
    assert rate_restatement(spark, small, root).count() == 0
    published = BucketedTable(spark, root, RATES_SCHEMA, RATE_KEYS).read()
    assert published.select(*RATE_KEYS).exceptAll(rate_cycles_batch(spark, small).select(*RATE_KEYS)).count() == 0
