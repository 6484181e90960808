"""Skew-safe operators against brute-force versions on small rows with odd cases."""

from collections import defaultdict
from campusdw.operators.relational import pick_smallest_row
from campusdw.operators.text import join_sorted_text
from campusdw.plans.quality import answer_quality


def test_join_sorted_text_matches_brute_force(spark):
    rows = [(1, "a", "9"), (1, "a", "10"), (1, "a", "9"), (1, "a", None), (1, None, "3"), (2, "b", None),
            (1, "a", "100"), (1, "a", "1000"), (1, "a", "1001"), (1, "a", "99")]
    rows += [(3, "c", str(v)) for v in range(0, 2000, 7)]
    df = spark.createDataFrame(rows, "g long, s string, v string")
    got = {(r.g, r.s): r.out for r in join_sorted_text(df, ["g", "s"], "v", "out").collect()}
    expected = defaultdict(list)
    for g, s, v in rows:
        expected[(g, s)]
        if v is not None:
            expected[(g, s)].append(v)
    assert got == {k: ",".join(sorted(v)) for k, v in expected.items()}
    assert got[(1, "a")] == "10,100,1000,1001,9,9,99"
    assert got[(2, "b")] == ""


def test_pick_smallest_row_prefers_nulls(spark):
    df = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (2, "z")], "k long, v string")
    assert sorted(map(tuple, pick_smallest_row(df, ["k"]).collect()), key=str) == [(1, None), (2, "z")]


def test_more_input_is_dealt_out_to_more_tasks(spark):
    tasks = [answer_quality(spark.range(100).repartition(splits).selectExpr(
        "id userid", "'1' score", "timestamp_ntz'2026-03-01 10:00:00' lasttime", "'20260301' dt", "'A' dn"))
        ._jdf.queryExecution().executedPlan().toString() for splits in (3, 30)]
    assert ", 12), REPARTITION_BY_NUM" in tasks[0] and ", 120), REPARTITION_BY_NUM" in tasks[1]
