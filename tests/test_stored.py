"""Stored tables: reruns, merge order and stops change nothing."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campusdw.plans import catalog, member, quiz, stored
from campusdw.plans.loads import cleaned


def _rows(df):
    return Counter(map(repr, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize("log, latest", [("members", member.current_members), ("questions", catalog.latest_questions)])
def test_upserts_in_any_order_and_again_give_the_same_table(spark, data_dir, log, latest):
    rows = cleaned(spark, os.path.join(data_dir, "sf0.001"), log)
    path = tempfile.mkdtemp(prefix="run-") + "/current"
    middle = rows.agg(F.expr("percentile_approx(cast(dt as long), 0.5)")).first()[0]
    newer, older = rows.where(F.col("dt") > str(middle)), rows.where(F.col("dt") <= str(middle))
    for part in (newer, older, newer):
        got = stored.upsert(part, path, latest)
    assert _rows(got) == _rows(latest(rows))


def test_a_stopped_detail_rebuild_goes_on_with_the_unfinished_days(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    path = tempfile.mkdtemp(prefix="run-") + "/detail"
    daily, asked = quiz.answer_detail_daily, []

    def stops_at_the_third(spark, root, day):
        asked.append(day)
        if len(asked) == 3:
            raise InterruptedError
        return daily(spark, root, day)

    monkeypatch.setattr(quiz, "answer_detail_daily", stops_at_the_third)
    with pytest.raises(InterruptedError):
        stored.rebuild_answer_detail(spark, root, path)
    got = stored.rebuild_answer_detail(spark, root, path)
    assert asked[3] == asked[2] and len(set(asked)) == len(asked) - 1
    assert _rows(got) == _rows(quiz.answer_detail_backfill(spark, root))
