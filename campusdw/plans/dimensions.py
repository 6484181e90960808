"""Site-scoped quiz dimensions and the full-width answer detail.

Each dimension joins one catalog with the lookups that complete it, on the
lookup id together with ``dn`` and the load day ``dt``, so a backfill of
many days joins each day's dumps only with each other:

- chapter:  chapters + chapter lists + points + point-question links (inner);
  one row per chapter, point and linked question
- course:   site courses + courses + course subjects (inner); one row per
  site course and subject
- major:    majors + quiz websites (on the major's ``siteid``) + businesses
  (inner)
- paper:    paper views + center links (left) + centers (left) + papers
  (inner); views without a center keep NULL center columns, views whose
  paper is missing drop out
- question: questions + question types (inner)

``answer_detail_wide`` star-joins the answers to the five dimensions.  Chapter
columns are joined on the chapter, point columns on the chapter and the
question, so an answer repeats only for each point of its own question, and for
each course subject and paper center.  Reports over the wide detail count
these rows.

Spark broadcasts the sides below its size threshold and splits the hot paper
view where a larger one needs a shuffle join.  The day run writes the dimensions
first and joins the written tables, whose sizes Spark knows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_KEYS = ["dn", "dt"]

CHAPTER_DIMENSION_COLUMNS = [
    "chapterid", "chapterlistid", "chaptername", "sequence", "showstatus", "status", "chapter_creator",
    "chapter_createtime", "chapter_courseid", "chapternum", "chapterallnum", "outchapterid", "chapterlistname",
    "pointid", "questionid", "questype", "pointname", "pointyear", "chapter", "excisenum", "pointlistid",
    "pointdescribe", "pointlevel", "typelist", "point_score", "thought", "remid", "pointnamelist", "typelistids",
    "pointlist", "dt", "dn",
]

COURSE_DIMENSION_COLUMNS = [
    "sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter", "sequence", "status",
    "sitecourse_creator", "sitecourse_createtime", "helppaperstatus", "servertype", "boardid", "showstatus",
    "majorid", "coursename", "isadvc", "chapterlistid", "pointlistid", "courseeduid", "edusubjectid", "dt", "dn",
]

MAJOR_DIMENSION_COLUMNS = [
    "majorid", "businessid", "siteid", "majorname", "shortname", "status", "sequence", "major_creator",
    "major_createtime", "businessname", "sitename", "domain", "multicastserver", "templateserver",
    "multicastgateway", "multicastport", "dt", "dn",
]

PAPER_DIMENSION_COLUMNS = [
    "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
    "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid", "status",
    "paper_view_creator", "paper_view_createtime", "paperviewcatid", "modifystatus", "description", "paperuse",
    "paperdifficult", "testreport", "paperuseshow", "centerid", "sequence", "centername", "centeryear",
    "centertype", "provideuser", "centerviewtype", "stage", "papercatid", "courseid", "paperyear", "suitnum",
    "papername", "totalscore", "chapterid", "chapterlistid", "dt", "dn",
]

QUESTION_DIMENSION_COLUMNS = [
    "questionid", "parentid", "questypeid", "quesviewtype", "content", "answer", "analysis", "limitminute",
    "score", "splitscore", "status", "optnum", "lecture", "creator", "createtime", "modifystatus", "attanswer",
    "questag", "vanalysisaddr", "difficulty", "quesskill", "vdeoaddr", "viewtypename", "description",
    "papertypename", "splitscoretype", "dt", "dn",
]

WIDE_DETAIL_COLUMNS = [
    "userid", "courseid", "questionid", "useranswer", "istrue", "lasttime", "opertype", "paperid", "spendtime",
    "chapterid", "chaptername", "chapternum", "chapterallnum", "outchapterid", "chapterlistname", "pointid",
    "questype", "pointyear", "chapter", "pointname", "excisenum", "pointdescribe", "pointlevel", "typelist",
    "point_score", "thought", "remid", "pointnamelist", "typelistids", "pointlist", "sitecourseid", "siteid",
    "sitecoursename", "coursechapter", "course_sequence", "course_status", "course_creator", "course_createtime",
    "servertype", "helppaperstatus", "boardid", "showstatus", "majorid", "coursename", "isadvc", "chapterlistid",
    "pointlistid", "courseeduid", "edusubjectid", "businessid", "majorname", "shortname", "major_status",
    "major_sequence", "major_creator", "major_createtime", "businessname", "sitename", "domain",
    "multicastserver", "templateserver", "multicastgateway", "multicastport", "paperviewid", "paperviewname",
    "paperparam", "openstatus", "explainurl", "iscontest", "contesttime", "conteststarttime", "contestendtime",
    "contesttimelimit", "dayiid", "paper_status", "paper_view_creator", "paper_view_createtime", "paperviewcatid",
    "modifystatus", "description", "paperuse", "testreport", "centerid", "paper_sequence", "centername",
    "centeryear", "centertype", "provideuser", "centerviewtype", "paper_stage", "papercatid", "paperyear",
    "suitnum", "papername", "totalscore", "question_parentid", "questypeid", "quesviewtype", "question_content",
    "question_answer", "question_analysis", "question_limitminute", "score", "splitscore", "lecture",
    "question_creator", "question_createtime", "question_modifystatus", "question_attanswer", "question_questag",
    "question_vanalysisaddr", "question_difficulty", "quesskill", "vdeoaddr", "question_description",
    "question_splitscoretype", "user_question_answer", "dt", "dn",
]


def _pick(df: DataFrame, columns: list[str], renames: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` (plus the day keys), renaming some, so no joined column is ambiguous."""
    renames = renames or {}
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns], *DAY_KEYS)


DIMENSION_NAMES = ("chapter", "course", "major", "paper", "question")


# Lookup log -> the columns a dimension takes from it (its join key first).
LOOKUP_COLUMNS = {
    "chapter_lists": ["chapterlistid", "status", "chapterallnum", "chapterlistname"],
    "courses": ["courseid", "majorid", "coursename", "isadvc", "chapterlistid", "pointlistid"],
    "course_subjects": ["courseid", "courseeduid", "edusubjectid"],
    "quiz_websites": ["siteid", "sitename", "domain", "multicastserver", "templateserver", "multicastgateway",
                      "multicastport"],
    "businesses": ["businessid", "businessname"],
    "center_papers": ["paperviewid", "sequence", "centerid"],
    "centers": ["centerid", "centername", "centeryear", "centertype", "provideuser", "centerviewtype", "stage"],
    "papers": ["paperid", "papercatid", "courseid", "paperyear", "suitnum", "papername", "totalscore", "chapterid",
               "chapterlistid"],
    "question_types": ["questypeid", "viewtypename", "description", "papertypename", "splitscoretype"],
}


def _lookup(log: str, df: DataFrame) -> DataFrame:
    return _pick(df, LOOKUP_COLUMNS[log])


def chapter_dimension(chapters: DataFrame, chapter_lists: DataFrame, points: DataFrame,
                      point_questions: DataFrame) -> DataFrame:
    """Chapters with their list, points and point-question links (all inner joins)."""
    chapter = _pick(chapters, ["chapterid", "chapterlistid", "chaptername", "sequence", "showstatus", "creator",
                               "createtime", "courseid", "chapternum", "outchapterid"],
                    {"creator": "chapter_creator", "createtime": "chapter_createtime",
                     "courseid": "chapter_courseid"})
    lists = _lookup("chapter_lists", chapter_lists)
    point = _pick(points, ["chapterid", "pointid", "pointname", "pointyear", "chapter", "excisenum", "pointlistid",
                           "pointdescribe", "pointlevel", "typelist", "score", "thought", "remid", "pointnamelist",
                           "typelistids", "pointlist"], {"score": "point_score"})
    links = _pick(point_questions, ["pointid", "questionid", "questype"])
    return (chapter.join(lists, ["chapterlistid", *DAY_KEYS])
            .join(point, ["chapterid", *DAY_KEYS])
            .join(links, ["pointid", *DAY_KEYS])
            .select(*CHAPTER_DIMENSION_COLUMNS))


def course_dimension(site_courses: DataFrame, courses: DataFrame, course_subjects: DataFrame) -> DataFrame:
    """Site courses with their course and its subjects (inner joins on ``courseid``)."""
    site_course = _pick(site_courses, ["sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter",
                                       "sequence", "status", "creator", "createtime", "helppaperstatus",
                                       "servertype", "boardid", "showstatus"],
                        {"creator": "sitecourse_creator", "createtime": "sitecourse_createtime"})
    course = _lookup("courses", courses)
    subjects = _lookup("course_subjects", course_subjects)
    return (site_course.join(course, ["courseid", *DAY_KEYS])
            .join(subjects, ["courseid", *DAY_KEYS])
            .select(*COURSE_DIMENSION_COLUMNS))


def major_dimension(majors: DataFrame, quiz_websites: DataFrame, businesses: DataFrame) -> DataFrame:
    """Majors with the quiz website of their ``siteid`` and their business line (inner joins)."""
    major = _pick(majors, ["majorid", "businessid", "siteid", "majorname", "shortname", "status", "sequence",
                           "creator", "createtime"],
                  {"creator": "major_creator", "createtime": "major_createtime"})
    website = _lookup("quiz_websites", quiz_websites)
    business = _lookup("businesses", businesses)
    return (major.join(website, ["siteid", *DAY_KEYS])
            .join(business, ["businessid", *DAY_KEYS])
            .select(*MAJOR_DIMENSION_COLUMNS))


def paper_dimension(paper_views: DataFrame, center_papers: DataFrame, centers: DataFrame,
                    papers: DataFrame) -> DataFrame:
    """Paper views with their centers (left joins, kept without one) and their paper (inner join)."""
    view = _pick(paper_views, ["paperviewid", "paperid", "paperviewname", "paperparam", "openstatus",
                               "explainurl", "iscontest", "contesttime", "conteststarttime", "contestendtime",
                               "contesttimelimit", "dayiid", "status", "creator", "createtime", "paperviewcatid",
                               "modifystatus", "description", "paperuse", "paperdifficult", "testreport",
                               "paperuseshow"],
                 {"creator": "paper_view_creator", "createtime": "paper_view_createtime"})
    links = _lookup("center_papers", center_papers)
    center = _lookup("centers", centers)
    paper = _lookup("papers", papers)
    return (view.join(paper, ["paperid", *DAY_KEYS])
            .join(links, ["paperviewid", *DAY_KEYS], "left")
            .join(center, ["centerid", *DAY_KEYS], "left")
            .select(*PAPER_DIMENSION_COLUMNS))


def question_dimension(questions: DataFrame, question_types: DataFrame) -> DataFrame:
    """Questions with their question type (inner join on ``questypeid``; ``quesviewtype`` is the question's)."""
    question = _pick(questions, QUESTION_DIMENSION_COLUMNS[:22])
    types = _lookup("question_types", question_types)
    return question.join(types, ["questypeid", *DAY_KEYS]).select(*QUESTION_DIMENSION_COLUMNS)


def quiz_dimensions(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five dimensions from cleaned catalogs and lookups keyed by raw log name."""
    t = tables
    return {
        "chapter": chapter_dimension(t["chapters"], t["chapter_lists"], t["points"], t["point_questions"]),
        "course": course_dimension(t["site_courses"], t["courses"], t["course_subjects"]),
        "major": major_dimension(t["majors"], t["quiz_websites"], t["businesses"]),
        "paper": paper_dimension(t["paper_views"], t["center_papers"], t["centers"], t["papers"]),
        "question": question_dimension(t["questions"], t["question_types"]),
    }


def answer_detail_wide(answers: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Cleaned answers star-joined to the five dimensions on id + dn + dt.

    An answer whose question has no point keeps NULL point columns; the other joins are inner.

    The fact's ``paperid`` gives way to the paper dimension's, its
    ``question_answer`` flag becomes ``user_question_answer``, and
    ``question_answer`` is the question's model answer.  ``courseid`` and
    ``siteid`` come from the course, ``chapterlistid`` and ``pointlistid``
    from the chapter, ``sitename`` and ``domain`` from the major.
    """
    fact = answers.select("userid", "paperviewid", "chapterid", "sitecourseid", "questionid", "majorid",
                          "useranswer", "istrue", "lasttime", "opertype", "spendtime", "score",
                          F.col("question_answer").alias("user_question_answer"), *DAY_KEYS)
    question = _pick(dimensions["question"],
                     ["questionid", "parentid", "questypeid", "quesviewtype", "content", "answer", "analysis",
                      "limitminute", "splitscore", "lecture", "creator", "createtime", "modifystatus", "attanswer",
                      "questag", "vanalysisaddr", "difficulty", "quesskill", "vdeoaddr", "description",
                      "splitscoretype"],
                     {"parentid": "question_parentid", "content": "question_content", "answer": "question_answer",
                      "analysis": "question_analysis", "limitminute": "question_limitminute",
                      "creator": "question_creator", "createtime": "question_createtime",
                      "modifystatus": "question_modifystatus", "attanswer": "question_attanswer",
                      "questag": "question_questag", "vanalysisaddr": "question_vanalysisaddr",
                      "difficulty": "question_difficulty", "description": "question_description",
                      "splitscoretype": "question_splitscoretype"})
    major = _pick(dimensions["major"],
                  ["majorid", "businessid", "majorname", "shortname", "status", "sequence", "major_creator",
                   "major_createtime", "businessname", "sitename", "domain", "multicastserver", "templateserver",
                   "multicastgateway", "multicastport"],
                  {"status": "major_status", "sequence": "major_sequence"})
    paper = _pick(dimensions["paper"],
                  ["paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
                   "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid", "status",
                   "paper_view_creator", "paper_view_createtime", "paperviewcatid", "modifystatus", "description",
                   "paperuse", "testreport", "centerid", "sequence", "centername", "centeryear", "centertype",
                   "provideuser", "centerviewtype", "stage", "papercatid", "paperyear", "suitnum", "papername",
                   "totalscore"],
                  {"status": "paper_status", "sequence": "paper_sequence", "stage": "paper_stage"})
    course = _pick(dimensions["course"],
                   ["sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter", "sequence", "status",
                    "sitecourse_creator", "sitecourse_createtime", "helppaperstatus", "servertype", "boardid",
                    "showstatus", "coursename", "isadvc", "courseeduid", "edusubjectid"],
                   {"sequence": "course_sequence", "status": "course_status",
                    "sitecourse_creator": "course_creator", "sitecourse_createtime": "course_createtime"})
    chapter = _pick(dimensions["chapter"], ["chapterid", "chapterlistid", "chaptername", "chapternum", "chapterallnum",
                                            "outchapterid", "chapterlistname"]).distinct()
    points = _pick(dimensions["chapter"],
                   ["chapterid", "questionid", "pointid", "questype", "pointname", "pointyear", "chapter", "excisenum",
                    "pointlistid", "pointdescribe", "pointlevel", "typelist", "point_score", "thought", "remid",
                    "pointnamelist", "typelistids", "pointlist"])
    return (fact.join(question, ["questionid", *DAY_KEYS])
            .join(major, ["majorid", *DAY_KEYS])
            .join(paper, ["paperviewid", *DAY_KEYS])
            .join(course, ["sitecourseid", *DAY_KEYS])
            .join(chapter, ["chapterid", *DAY_KEYS])
            .join(points, ["chapterid", "questionid", *DAY_KEYS], "left")
            .select(*WIDE_DETAIL_COLUMNS))
