"""Exam reports over a few rows worked out by hand."""

from decimal import Decimal

from pyspark.sql import functions as F

from campusdw.plans import history, quiz

DETAIL = ("paperviewid long, paperviewname string, dn string, userid long, questionid long, score decimal(10,1), "
          "spendtime decimal(12,2), user_question_answer string")


def _detail(spark, scores=(), flags=(), users=()):
    size = max(len(scores), len(flags), len(users))
    pad = lambda values: [*values, *[None] * (size - len(values))]
    return spark.createDataFrame(
        [(1, "mock", "webA", user, 7, None if score is None else Decimal(score), None, flag)
         for score, flag, user in zip(pad(scores), pad(flags), pad(users))], DETAIL)


def _values(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_sixty_passes_and_fails(spark):
    mixed = _detail(spark, ["50", "60", "70", "80", "-1"])
    assert _values(quiz.paper_pass_rate(mixed, "d"), "unpass", "pass", "rate") == [(2, 3, Decimal("0.60"))]
    assert _values(quiz.paper_pass_rate(_detail(spark, ["70", "80"]), "d"), "pass") == []


def test_sixty_only_passes_in_the_exclusive_rate(spark):
    columns = ["unpass", "pass", "rate"]
    mixed, passed = _detail(spark, ["50", "60", "70", "80", "-1"]), _detail(spark, ["70", "80"])
    assert _values(quiz.paper_pass_rate_exclusive(mixed, "d"), *columns) == [(1, 3, Decimal("0.75"))]
    assert _values(quiz.paper_pass_rate_exclusive(passed, "d"), *columns) == [(0, 2, Decimal("1.00"))]


def test_accuracy_counts_only_right_and_wrong(spark):
    detail = _detail(spark, flags=["1", "1", "0", "2", None])
    assert _values(quiz.question_accuracy(detail, "d"), "uncorrect", "correct", "rate") == [(1, 2, Decimal("0.67"))]


def test_means_round_half_away_from_zero(spark):
    averages = quiz.paper_averages(_detail(spark, ["60.0", "60.1"]), "d")
    assert _values(averages, "avgscore", "avgspendtime") == [(Decimal("60.1"), None)]


def test_bands_list_each_answer_of_a_user(spark):
    detail = _detail(spark, ["50", "55", "60"], users=[9, 10, 9])
    assert _values(quiz.paper_score_segments(detail, "d"), "seg", "userids") == [("40-60", "10,9,9")]
    assert sorted(_values(quiz.paper_score_segment_users(detail, "d"), "seg", "userid", "answers")) == [
        ("40-60", 9, 2), ("40-60", 10, 1)]


def test_a_tier_counts_from_its_start_to_the_day_before_its_end(spark):
    versions = spark.sql("""select * from values
        (1, 'webA', date'2026-03-01', date'2026-03-03', 'gold'), (1, 'webA', date'2026-03-03', date'9999-12-31', 'iron'),
        (2, 'webA', date'2026-03-02', date'9999-12-31', 'gold') as v(uid, dn, start_time, end_time, vip_level)""")
    days = spark.createDataFrame([("20260301",), ("20260302",), ("20260304",)], "dt string")
    got = _values(history.tier_population(versions, days), F.date_format("as_of", "dd"), "vip_level", "members")
    assert sorted(got) == [("01", "gold", 1), ("02", "gold", 2), ("04", "gold", 1), ("04", "iron", 1)]
