"""Payment history merge: hand-worked cases and merge laws (order, replay, backfill)."""

import datetime as dt
import itertools
import tempfile
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from campusdw.operators.history import HISTORY_COLUMNS, OPEN_END, build_versions, merge_history
from campusdw.plans.history import day_changes, day_deltas, merge_into_table, stored_history

D = dt.date
HISTORY_DDL = "uid bigint, paymoney decimal(20,4), vip_level string, start_time date, end_time date, dn string"
DELTA_DDL = "uid bigint, dn string, amount decimal(20,4), vip_level string, start_time date"


def _empty(spark):
    return spark.createDataFrame([], HISTORY_DDL)


def _delta(spark, rows):
    return spark.createDataFrame([(u, dn, Decimal(a), lvl, d) for u, dn, a, lvl, d in rows], DELTA_DDL)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*HISTORY_COLUMNS).collect())


def test_two_payments_then_replay_then_backfill(spark):
    h = merge_history(_empty(spark), _delta(spark, [(1, "webA", "100", "gold", D(2024, 1, 1))]))
    h = merge_history(h, _delta(spark, [(1, "webA", "50", "gold", D(2024, 1, 3))]))
    expected = [(1, Decimal("100.0000"), "gold", D(2024, 1, 1), D(2024, 1, 3), "webA"),
                (1, Decimal("150.0000"), "gold", D(2024, 1, 3), OPEN_END, "webA")]
    assert _rows(h) == expected
    replayed = merge_history(h, _delta(spark, [(1, "webA", "50", "gold", D(2024, 1, 3))]))
    assert _rows(replayed) == expected
    back = merge_history(replayed, _delta(spark, [(1, "webA", "5", "silver", D(2024, 1, 2))]))
    assert _rows(back) == [(1, Decimal("100.0000"), "gold", D(2024, 1, 1), D(2024, 1, 2), "webA"),
                           (1, Decimal("105.0000"), "silver", D(2024, 1, 2), D(2024, 1, 3), "webA"),
                           (1, Decimal("155.0000"), "gold", D(2024, 1, 3), OPEN_END, "webA")]


def test_untouched_keys_pass_through(spark):
    h = merge_history(_empty(spark), _delta(spark, [(1, "webA", "10", "a", D(2024, 1, 1)),
                                                    (2, "webB", "20", "b", D(2024, 1, 1))]))
    h2 = merge_history(h, _delta(spark, [(1, "webA", "1", "a", D(2024, 1, 2))]))
    assert [r for r in _rows(h2) if r[0] == 2] == [r for r in _rows(h) if r[0] == 2]


def test_any_merge_order_equals_one_pass_rebuild(spark):
    days = [
        [(1, "webA", "10", "a", D(2024, 1, 1)), (2, "webA", "7", "b", D(2024, 1, 1))],
        [(1, "webA", "20", "c", D(2024, 1, 2))],
        [(1, "webA", "-5", "a", D(2024, 1, 3)), (2, "webA", "1", "a", D(2024, 1, 3))],
        [(1, "webB", "3", "z", D(2024, 1, 4))],
    ]
    rebuild = _rows(build_versions(_delta(spark, [r for d in days for r in d])))
    for order in [(0, 1, 2, 3), (2, 0, 3, 1), (3, 2, 1, 0, 1)]:
        h = _empty(spark)
        for i in order:
            h = merge_history(h, _delta(spark, days[i]))
        assert _rows(h) == rebuild
    # Each key has exactly one open version and contiguous intervals.
    by_key = {}
    for r in rebuild:
        by_key.setdefault((r[0], r[5]), []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r[3])
        assert sum(1 for v in versions if v[4] == OPEN_END) == 1
        for a, b in itertools.pairwise(versions):
            assert a[4] == b[3]


def test_daily_delta_groups_by_member_and_site(spark):
    payments = spark.createDataFrame(
        [(7, Decimal("10"), 1, 1, "20240115", "webA"), (7, Decimal("20"), 1, 1, "20240115", "webB"),
         (7, Decimal("5"), 1, 9, "20240115", "webA"), (8, None, 1, 1, "20240115", "webA")],
        "uid bigint, paymoney decimal(10,4), siteid bigint, vip_id bigint, dt string, dn string")
    tiers = spark.createDataFrame([(1, "gold", "x", "webA"), (1, "gold", "x", "webB")],
                                  "vip_id bigint, vip_level string, next_level string, dn string")
    got = sorted(tuple(r) for r in day_deltas(payments, tiers).orderBy("uid", "dn").collect())
    assert got == [(7, "webA", Decimal("10.0000"), "gold", D(2024, 1, 15)),
                   (7, "webB", Decimal("20.0000"), "gold", D(2024, 1, 15)),
                   (8, "webA", Decimal("0.0000"), "gold", D(2024, 1, 15))]


def _files(path):
    return {str(f.relative_to(path)): f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}


def test_merging_a_day_leaves_closed_versions_on_disk_as_they_were(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/payment_history"
    days = {D(2024, 1, 1): [(1, "webA", "10", "a"), (2, "webA", "7", "b")], D(2024, 1, 2): [(1, "webA", "20", "c")],
            D(2024, 1, 4): [(1, "webA", "5", "a"), (3, "webB", "1", "a")], D(2024, 1, 3): [(1, "webA", "2", "a")]}

    def merge(day):
        merge_into_table(spark, path, _delta(spark, [(*row, day) for row in days[day]]), F.lit(day))

    merge(D(2024, 1, 1))
    merge(D(2024, 1, 2))
    before = _files(path)
    merge(D(2024, 1, 4))
    closed = {f: t for f, t in before.items() if "end_time=2024-01-02" in f}
    assert closed and closed.items() <= _files(path).items()
    changes = {(r.change, r.uid, r.start_time, r.end_time, int(r.paymoney))
               for r in day_changes(stored_history(spark, path), "20240104").collect()}
    assert changes == {("opened", 1, D(2024, 1, 4), OPEN_END, 35), ("closed", 1, D(2024, 1, 2), D(2024, 1, 4), 30),
                       ("opened", 3, D(2024, 1, 4), OPEN_END, 1)}
    # A late day gives later versions a new total; what ended before it stays as it was.
    merge(D(2024, 1, 3))
    merge(D(2024, 1, 3))
    assert closed.items() <= _files(path).items()
    late = {(r.change, r.start_time, int(r.paymoney)) for r in day_changes(stored_history(spark, path), "20240103").collect()}
    assert late == {("opened", D(2024, 1, 3), 32), ("closed", D(2024, 1, 2), 30), ("restated", D(2024, 1, 4), 37)}
    rebuilt = build_versions(_delta(spark, [(*row, day) for day, rows in days.items() for row in rows]))
    assert _rows(stored_history(spark, path)) == _rows(rebuilt)
