"""Readers and writers: malformed log lines set aside, partition overwrites keep other days."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from campusdw.plans.loads import load_json_log
from campusdw.sources.sinks import overwrite_partitions


def test_json_log_sets_malformed_lines_aside(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "payments.json")
    # Made-up payment lines for the test; the last line is deliberately truncated.
    good = [{"uid": 7, "paymoney": "120.50", "siteid": 2, "vip_id": 1, "dt": "20240115", "dn": "webB"},
            {"uid": 8, "paymoney": "N/A", "siteid": 2, "vip_id": None, "dt": "20240115", "dn": "webA"}]
    with open(path, "w") as f:
        for row in good:
            f.write(json.dumps(row) + "\n")
        f.write('{"uid": 9, "paymoney": "1.00", "siteid"\n')
    warehouse, quarantine = os.path.join(folder, "wh"), os.path.join(folder, "q")
    bad = load_json_log(spark, path, "payments", warehouse, quarantine)
    assert bad.count() == 1
    loaded = spark.read.parquet(os.path.join(warehouse, "payment")).orderBy("uid").collect()
    assert [(r.uid, r.paymoney is None) for r in loaded] == [(7, False), (8, True)]
    assert str(loaded[0].paymoney) == "120.5000"


def test_overwrite_replaces_only_present_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    day1 = spark.createDataFrame([(1, "d1", "webA"), (2, "d1", "webB")], "v long, dt string, dn string")
    day2 = spark.createDataFrame([(3, "d2", "webA")], "v long, dt string, dn string")
    overwrite_partitions(day1, path, ["dt", "dn"])
    overwrite_partitions(day2, path, ["dt", "dn"])
    overwrite_partitions(spark.createDataFrame([(4, "d2", "webA")], "v long, dt string, dn string"), path, ["dt", "dn"])
    got = sorted((r.v, r.dt, r.dn) for r in spark.read.parquet(path).collect())
    assert got == [(1, "d1", "webA"), (2, "d1", "webB"), (4, "d2", "webA")]
