"""Quiz lookup loads, the five dimensions and the wide answer detail on small hand-built rows."""

from decimal import Decimal

import pytest

from campusdw.plans import dimensions
from campusdw.plans.loads import clean
from campusdw.sources.specs import LOOKUP_LOGS, raw_schema

DAY = "20260311"
OTHER_DAY = "20260310"


def raw(spark, log, rows):
    """Raw rows of ``log`` from dicts; unnamed fields are filled as ``<log>.<field>`` text or NULL ids."""
    schema = raw_schema(log)
    full = []
    for row in rows:
        values = []
        for f in schema.fields:
            if f.name in row:
                values.append(row[f.name])
            elif f.dataType.simpleString() == "string":
                values.append(f"{log}.{f.name}")
            else:
                values.append(None)
        full.append(tuple(values))
    return clean(log, spark.createDataFrame(full, schema))


def test_lookup_loads_keep_columns_and_add_placeholders(spark):
    expected_widths = {"points": 24, "papers": 15, "chapter_lists": 10, "point_questions": 7, "courses": 13,
                       "course_subjects": 8, "quiz_websites": 13, "businesses": 9, "center_papers": 8,
                       "centers": 15, "question_types": 13}
    for log in LOOKUP_LOGS:
        assert len(raw(spark, log, []).columns) == expected_widths[log], log
    points = raw(spark, "points", [{"pointid": 1, "score": "2.25", "dt": DAY, "dn": "webA"},
                                   {"pointid": 2, "score": "-2.25", "dt": DAY, "dn": "webA"},
                                   {"pointid": 3, "score": "abc", "dt": DAY, "dn": "webA"},
                                   {"pointid": 4, "score": None, "dt": DAY, "dn": "webA"}])
    cols = points.columns
    assert cols[cols.index("pointnamelist") + 1] == "typelistids"
    got = {r.pointid: (r.score, r.typelistids) for r in points.collect()}
    assert got == {1: (Decimal("2.3"), "-"), 2: (Decimal("-2.3"), "-"), 3: (None, "-"), 4: (None, "-")}
    papers = raw(spark, "papers", [{"paperid": 1, "totalscore": "99.95", "dt": DAY, "dn": "webA"}])
    assert papers.first().totalscore == Decimal("100.0")
    lists = raw(spark, "chapter_lists", [{"chapterlistid": 1, "dt": DAY, "dn": "webA"}])
    assert lists.columns[lists.columns.index("chapterallnum") + 1] == "sequence"
    assert lists.first().sequence == "-"
    courses = raw(spark, "courses", [{"courseid": 1, "dt": DAY, "dn": "webA"}])
    assert courses.columns[courses.columns.index("coursename") + 1] == "coursechapter"
    assert courses.first().coursechapter == "-"


@pytest.fixture(scope="module")
def quiz_tables(spark):
    """One answer whose chapter has three point-question links and whose course has two subjects.

    Rows of another site and another day carry the same ids, so a join that
    forgets ``dn`` or ``dt`` gives a wrong answer.
    """
    t = {}
    t["answers"] = raw(spark, "answers", [
        {"userid": 7, "paperviewid": 30, "chapterid": 10, "sitecourseid": 20, "questionid": 50, "majorid": 100,
         "paperid": 999, "score": "80.25", "spendtime": "12", "question_answer": "1", "dt": DAY, "dn": "webA"},
        # the same ids on the other site, with no catalogs there: dropped
        {"userid": 8, "paperviewid": 30, "chapterid": 10, "sitecourseid": 20, "questionid": 50, "majorid": 100,
         "dt": DAY, "dn": "webB"},
    ])
    site_rows = [("webA", DAY), ("webB", OTHER_DAY)]
    t["chapters"] = raw(spark, "chapters", [{"chapterid": 10, "chapterlistid": 1, "courseid": 5, "dt": d, "dn": s}
                                            for s, d in site_rows])
    t["chapter_lists"] = raw(spark, "chapter_lists", [{"chapterlistid": 1, "courseid": 5, "dt": d, "dn": s}
                                                      for s, d in site_rows])
    t["points"] = raw(spark, "points", [{"pointid": 3, "chapterid": 10, "score": "1.05", "dt": d, "dn": s}
                                        for s, d in site_rows])
    t["point_questions"] = raw(spark, "point_questions", [
        {"pointid": 3, "questionid": q, "dt": d, "dn": s} for q in (50, 51, 52) for s, d in site_rows])
    t["site_courses"] = raw(spark, "site_courses", [{"sitecourseid": 20, "siteid": 2, "courseid": 5, "dt": DAY,
                                                     "dn": "webA"}])
    t["courses"] = raw(spark, "courses", [{"courseid": 5, "majorid": 100, "dt": DAY, "dn": "webA"}])
    t["course_subjects"] = raw(spark, "course_subjects", [{"courseid": 5, "courseeduid": e, "edusubjectid": e,
                                                           "dt": DAY, "dn": "webA"} for e in (1, 2)])
    t["majors"] = raw(spark, "majors", [{"majorid": 100, "businessid": 4, "siteid": 2, "dt": DAY, "dn": "webA"}])
    t["quiz_websites"] = raw(spark, "quiz_websites", [{"siteid": 2, "dt": DAY, "dn": "webA"}])
    t["businesses"] = raw(spark, "businesses", [{"businessid": 4, "dt": DAY, "dn": "webA"}])
    t["paper_views"] = raw(spark, "paper_views", [
        {"paperviewid": 30, "paperid": 40, "dt": DAY, "dn": "webA"},
        {"paperviewid": 31, "paperid": 41, "dt": DAY, "dn": "webA"},   # no center: kept
        {"paperviewid": 32, "paperid": 49, "dt": DAY, "dn": "webA"},   # no paper: dropped
    ])
    t["center_papers"] = raw(spark, "center_papers", [{"paperviewid": 30, "centerid": 6, "dt": DAY, "dn": "webA"}])
    t["centers"] = raw(spark, "centers", [{"centerid": 6, "dt": DAY, "dn": "webA"}])
    t["papers"] = raw(spark, "papers", [{"paperid": p, "totalscore": "100", "dt": DAY, "dn": "webA"}
                                        for p in (40, 41)])
    t["questions"] = raw(spark, "questions", [{"questionid": 50, "questypeid": 1, "score": "5", "dt": DAY,
                                               "dn": "webA"}])
    t["question_types"] = raw(spark, "question_types", [{"questypeid": 1, "dt": DAY, "dn": "webA"}])
    return t


def test_dimension_columns(quiz_tables):
    dims = dimensions.quiz_dimensions(quiz_tables)
    assert dims["chapter"].columns == dimensions.CHAPTER_DIMENSION_COLUMNS and len(dims["chapter"].columns) == 32
    assert dims["course"].columns == dimensions.COURSE_DIMENSION_COLUMNS and len(dims["course"].columns) == 22
    assert dims["major"].columns == dimensions.MAJOR_DIMENSION_COLUMNS and len(dims["major"].columns) == 18
    assert dims["paper"].columns == dimensions.PAPER_DIMENSION_COLUMNS and len(dims["paper"].columns) == 40
    assert dims["question"].columns == dimensions.QUESTION_DIMENSION_COLUMNS and len(dims["question"].columns) == 28


def test_chapter_dimension_one_row_per_point_question_and_site_day(quiz_tables):
    rows = dimensions.quiz_dimensions(quiz_tables)["chapter"].collect()
    assert sorted((r.dn, r.dt, r.questionid) for r in rows) == sorted(
        [(s, d, q) for q in (50, 51, 52) for s, d in [("webA", DAY), ("webB", OTHER_DAY)]])
    a = [r for r in rows if r.dn == "webA"][0]
    assert (a.status, a.chapterlistname, a.point_score, a.chapter_courseid) == (
        "chapter_lists.status", "chapter_lists.chapterlistname", Decimal("1.1"), 5)
    assert (a.sequence, a.chapter_creator, a.typelistids) == ("chapters.sequence", "chapters.creator", "-")


def test_paper_dimension_keeps_views_without_center_and_drops_views_without_paper(quiz_tables):
    rows = {r.paperviewid: r for r in dimensions.quiz_dimensions(quiz_tables)["paper"].collect()}
    assert sorted(rows) == [30, 31]
    assert (rows[30].centerid, rows[30].centername, rows[30].sequence) == (6, "centers.centername",
                                                                           "center_papers.sequence")
    assert (rows[31].centerid, rows[31].centername, rows[31].sequence) == (None, None, None)
    assert (rows[31].papername, rows[31].totalscore, rows[31].status) == ("papers.papername", Decimal("100.0"), "-")
    assert rows[30].openstatus == "paper_views.openstatus"


def test_course_major_question_dimensions_take_columns_from_the_right_side(quiz_tables):
    dims = dimensions.quiz_dimensions(quiz_tables)
    course = dims["course"].collect()
    assert sorted(r.edusubjectid for r in course) == [1, 2]
    assert {(r.status, r.sequence, r.coursename, r.helppaperstatus) for r in course} == {
        ("site_courses.status", "site_courses.sequence", "courses.coursename", "site_courses.helpparperstatus")}
    major = dims["major"].first()
    assert (major.status, major.sitename, major.businessname, major.major_creator) == (
        "majors.status", "quiz_websites.sitename", "businesses.businessname", "majors.creator")
    question = dims["question"].first()
    assert (question.quesviewtype, question.description, question.status, question.score) == (
        "questions.quesviewtype", "question_types.description", "questions.status", Decimal("5.0"))


def test_wide_detail_repeats_per_subject_but_not_for_other_questions_of_the_chapter(quiz_tables):
    dims = dimensions.quiz_dimensions(quiz_tables)
    wide = dimensions.answer_detail_wide(quiz_tables["answers"], dims)
    assert wide.columns == dimensions.WIDE_DETAIL_COLUMNS and len(wide.columns) == 119
    rows = wide.collect()
    # 1 point of the answer's own question x 2 course subjects x 1 center; the chapter's other 2 questions add nothing
    assert len(rows) == 2
    assert {(r.userid, r.dn, r.dt) for r in rows} == {(7, "webA", DAY)}
    r = rows[0]
    assert (r.paperid, r.courseid, r.siteid, r.score, r.question_answer, r.user_question_answer) == (
        40, 5, 2, Decimal("80.3"), "questions.answer", "1")
    assert (r.sitename, r.domain, r.paper_status, r.course_status, r.major_status) == (
        "quiz_websites.sitename", "quiz_websites.domain", "-", "site_courses.status", "majors.status")
    assert (r.description, r.question_description, r.paper_sequence, r.course_sequence) == (
        "paper_views.description", "question_types.description", "center_papers.sequence",
        "site_courses.sequence")
    assert (r.course_creator, r.chapterlistid, r.pointid, r.questype) == (
        "site_courses.creator", 1, 3, "point_questions.questype")


def test_wide_detail_keeps_answers_whose_question_has_no_point(spark, quiz_tables):
    links = quiz_tables["point_questions"].where("questionid != 50")
    dims = dimensions.quiz_dimensions(quiz_tables | {"point_questions": links})
    rows = dimensions.answer_detail_wide(quiz_tables["answers"], dims).collect()
    assert [(r.userid, r.chapterlistid, r.pointid) for r in rows] == [(7, 1, None)] * 2


def test_dimension_day_run_writes_tables_and_reruns_idempotently(spark, quiz_tables):
    from campusdw.plans import runs
    from campusdw.session import work_folder

    warehouse = work_folder(spark, "dimension-run-test")
    runs.run_quiz_dimension_day(spark, quiz_tables, warehouse, DAY)
    runs.run_quiz_dimension_day(spark, quiz_tables, warehouse, DAY)
    wide = spark.read.parquet(f"{warehouse}/answer_detail_wide")
    assert wide.count() == 2
    counts = {name: spark.read.parquet(f"{warehouse}/{name}_dimension").count()
              for name in dimensions.DIMENSION_NAMES}
    # chapter rows of both site-days; the other tables hold the run day only
    assert counts == {"chapter": 6, "course": 2, "major": 1, "paper": 2, "question": 1}
