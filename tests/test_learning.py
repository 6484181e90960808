"""Mastery of knowledge points and activity after registration, worked by hand."""

import datetime as dt
from decimal import Decimal

from campusdw.plans import learning
from campusdw.sources.specs import raw_schema


def rows(spark, log, *given):
    names = raw_schema(log).fieldNames()
    return spark.createDataFrame([tuple(({"dn": "webA"} | row).get(name) for name in names) for row in given],
                                 raw_schema(log))


def test_an_answer_counts_once_for_each_point_of_its_question(spark):
    first, second = "20260302", "20260303"
    answers = rows(spark, "answers", *[
        {"userid": user, "questionid": question, "question_answer": mark, "dt": day} for user, question, mark, day in [
            (1, 50, "1", first), (1, 50, "1", first), (1, 50, "0", second), (1, 51, "1", first), (1, 50, "2", first),
            (1, 50, None, first), (None, 50, "1", first), (2, 52, "1", first)]])
    links = rows(spark, "point_questions", *[
        {"pointid": point, "questionid": question, "dt": day} for point, question, day in [
            (7, 50, first), (7, 50, first), (8, 50, first), (7, 51, first), (7, 50, second)]])
    points = rows(spark, "points", {"pointid": 7, "pointname": "old", "dt": first},
                  {"pointid": 7, "pointname": "new", "dt": second})
    found = {tuple(r) for r in learning.point_mastery(answers, links, points).collect()}
    # Point 7: two right answers to question 50, one to 51 and a wrong one on the second day.  Question 52 has no point.
    assert found == {(1, 7, "webA", "new", 3, 1, Decimal("0.75")), (1, 8, "webA", None, 2, 0, Decimal("1.00"))}


def test_cohorts_count_members_by_days_since_their_first_registration(spark):
    registrations = rows(spark, "registrations", *[
        {"uid": uid, "dt": day, "dn": site} for uid, day, site in [
            (1, "20260302", "webA"), (1, "20260304", "webA"), (2, "20260302", "webA"), (3, "20260303", "webA"),
            (1, "20260303", "webB")]])
    at = lambda day, hour=9: dt.datetime(2026, 3, day, hour)
    answers = rows(spark, "answers", *[
        {"userid": user, "lasttime": time, "dt": "20260309", "dn": site} for user, time, site in [
            (1, at(2), "webA"), (1, at(2, 23), "webA"), (2, at(4), "webA"), (1, at(4), "webA"), (3, at(2), "webA"),
            (1, at(2), "webB"), (9, at(3), "webA"), (None, at(3), "webA")]])
    found = {tuple(r) for r in learning.cohort_activity(registrations, answers).collect()}
    assert found == {("20260302", "webA", 0, 2, 1, 0.5), ("20260302", "webA", 2, 2, 2, 1.0)}


def test_an_examinees_answers_are_dealt_out_once(spark, tmp_path):
    def written(log, *given):
        rows(spark, log, *given).write.parquet(f"{tmp_path}/{log}")
        return spark.read.parquet(f"{tmp_path}/{log}")

    day = "20260302"
    found = learning.point_mastery(written("answers", {"userid": 1, "questionid": 50, "question_answer": "1", "dt": day}),
                                   written("point_questions", {"pointid": 7, "questionid": 50, "dt": day}),
                                   written("points", {"pointid": 7, "pointname": "p", "dt": day}))
    assert found._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(userid") == 1
