"""Declared schemas of the raw logs and of the cleaned tables.

Raw logs carry ids as bigint and everything else as text, exactly as the
site logs them; cleaning types money, scores and times.  Every raw table is
read with its declared schema so that no job depends on inference.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


# Raw logs, in the column order the site writes them.
RAW_DDL: dict[str, str] = {
    "members": (
        "uid bigint, ad_id bigint, birthday string, email string, fullname string, iconurl string, "
        "lastlogin string, mailaddr string, memberlevel string, password string, paymoney string, "
        "phone string, qq string, register string, regupdatetime string, unitname string, userip string, "
        "zipcode string, dt string, dn string"
    ),
    "registrations": (
        "uid bigint, appkey string, appregurl string, bdp_uuid string, createtime string, domain string, "
        "isranreg string, regsource string, websiteid bigint, dt string, dn string"
    ),
    "payments": "uid bigint, paymoney string, siteid bigint, vip_id bigint, dt string, dn string",
    "vip_levels": (
        "vip_id bigint, vip_level string, start_time string, end_time string, last_modify_time string, "
        "max_free string, min_free string, next_level string, operator string, dn string"
    ),
    "base_ads": "adid bigint, adname string, dn string",
    "base_websites": (
        "siteid bigint, sitename string, siteurl string, delete string, createtime string, creator string, dn string"
    ),
    "answers": (
        "userid bigint, paperviewid bigint, chapterid bigint, sitecourseid bigint, questionid bigint, "
        "majorid bigint, useranswer string, istrue string, lasttime timestamp_ntz, opertype string, "
        "paperid bigint, spendtime string, score string, question_answer string, dt string, dn string"
    ),
    "questions": (
        "questionid bigint, parentid bigint, questypeid bigint, quesviewtype string, content string, "
        "answer string, analysis string, limitminute string, score string, splitscore string, status string, "
        "optnum string, lecture string, creator string, createtime string, modifystatus string, "
        "attanswer string, questag string, vanalysisaddr string, difficulty string, quesskill string, "
        "vdeoaddr string, dt string, dn string"
    ),
    "chapters": (
        "chapterid bigint, chapterlistid bigint, chaptername string, sequence string, showstatus string, "
        "creator string, createtime string, courseid bigint, chapternum string, outchapterid bigint, "
        "dt string, dn string"
    ),
    "site_courses": (
        "sitecourseid bigint, siteid bigint, courseid bigint, sitecoursename string, coursechapter string, "
        "sequence string, status string, creator string, createtime string, helpparperstatus string, "
        "servertype string, boardid bigint, showstatus string, dt string, dn string"
    ),
    "paper_views": (
        "paperviewid bigint, paperid bigint, paperviewname string, paperparam string, openstatus string, "
        "explainurl string, iscontest string, contesttime string, contesttimelimit string, dayiid string, "
        "creator string, createtime string, paperviewcatid bigint, modifystatus string, description string, "
        "papertype string, downurl string, paperuse string, paperdifficult string, testreport string, "
        "paperuseshow string, dt string, dn string"
    ),
    "majors": (
        "majorid bigint, businessid bigint, siteid bigint, majorname string, shortname string, status string, "
        "sequence string, creator string, createtime string, columm_sitetype string, dt string, dn string"
    ),
    # Quiz lookups that complete the five dimensions; each is a full dump per load day.
    "points": (
        "pointid bigint, courseid bigint, pointname string, pointyear string, chapter string, creator string, "
        "createtime string, status string, modifystatus string, excisenum string, pointlistid bigint, "
        "chapterid bigint, sequece string, pointdescribe string, pointlevel string, typelist string, "
        "score string, thought string, remid string, pointnamelist string, pointlist string, dt string, dn string"
    ),
    "papers": (
        "paperid bigint, papercatid bigint, courseid bigint, paperyear string, chapter string, suitnum string, "
        "papername string, status string, creator string, createtime string, totalscore string, "
        "chapterid bigint, chapterlistid bigint, dt string, dn string"
    ),
    "chapter_lists": (
        "chapterlistid bigint, chapterlistname string, courseid bigint, chapterallnum string, status string, "
        "creator string, createtime string, dt string, dn string"
    ),
    "point_questions": (
        "pointid bigint, questionid bigint, questype string, creator string, createtime string, dt string, dn string"
    ),
    "courses": (
        "courseid bigint, majorid bigint, coursename string, sequence string, isadvc string, creator string, "
        "createtime string, status string, chapterlistid bigint, pointlistid bigint, dt string, dn string"
    ),
    "course_subjects": (
        "courseeduid bigint, edusubjectid bigint, courseid bigint, creator string, createtime string, "
        "majorid bigint, dt string, dn string"
    ),
    "quiz_websites": (
        "siteid bigint, sitename string, domain string, sequence string, multicastserver string, "
        "templateserver string, status string, creator string, createtime string, multicastgateway string, "
        "multicastport string, dt string, dn string"
    ),
    "businesses": (
        "businessid bigint, businessname string, sequence string, status string, creator string, "
        "createtime string, siteid bigint, dt string, dn string"
    ),
    "center_papers": (
        "paperviewid bigint, centerid bigint, openstatus string, sequence string, creator string, "
        "createtime string, dt string, dn string"
    ),
    "centers": (
        "centerid bigint, centername string, centeryear string, centertype string, openstatus string, "
        "centerparam string, description string, creator string, createtime string, sequence string, "
        "provideuser string, centerviewtype string, stage string, dt string, dn string"
    ),
    "question_types": (
        "quesviewtype string, viewtypename string, questypeid bigint, description string, status string, "
        "creator string, createtime string, papertypename string, sequence string, remark string, "
        "splitscoretype string, dt string, dn string"
    ),
}

# Small quiz logs arrive in one landing table, told apart by its column ``log``.  There each log's key is named
# ``id`` and its name column ``name``; these are the log's own names for them.
LANDING_TABLE = "quiz_lookups"
LANDED_LOGS: dict[str, dict[str, str]] = {
    "papers": {"id": "paperid", "name": "papername"},
    "chapter_lists": {"id": "chapterlistid", "name": "chapterlistname"},
    "courses": {"id": "courseid", "name": "coursename"},
    "course_subjects": {"id": "courseeduid"},
    "quiz_websites": {"id": "siteid", "name": "sitename"},
    "businesses": {"id": "businessid", "name": "businessname"},
    "centers": {"id": "centerid", "name": "centername"},
    "question_types": {"id": "questypeid", "name": "viewtypename"},
}

# The quiz lookup logs, in the order their loads run.
LOOKUP_LOGS = ("points", "papers", "chapter_lists", "point_questions", "courses", "course_subjects",
               "quiz_websites", "businesses", "center_papers", "centers", "question_types")


def raw_schema(name: str) -> T.StructType:
    """Declared schema of one raw log."""
    return _schema(RAW_DDL[name])


@dataclass(frozen=True)
class TableSpec:
    """Where a cleaned table lives and how it is partitioned and written."""

    name: str
    partition_by: tuple[str, ...]
    mode: str = "overwrite"          # "overwrite" replaces present partitions, "append" adds rows
    columns: tuple[str, ...] = field(default=())


# Cleaned warehouse tables.  Lookups without a load day are partitioned by site only.
CLEAN_TABLES: dict[str, TableSpec] = {
    "member": TableSpec("member", ("dt", "dn"), "append"),
    "member_regtype": TableSpec("member_regtype", ("dt", "dn")),
    "payment": TableSpec("payment", ("dt", "dn")),
    "vip_level": TableSpec("vip_level", ("dn",)),
    "base_ad": TableSpec("base_ad", ("dn",), "append"),
    "base_website": TableSpec("base_website", ("dn",)),
    "answer": TableSpec("answer", ("dt", "dn")),
    "question": TableSpec("question", ("dt", "dn")),
    "chapter": TableSpec("chapter", ("dt", "dn")),
    "site_course": TableSpec("site_course", ("dt", "dn")),
    "paper_view": TableSpec("paper_view", ("dt", "dn")),
    "major": TableSpec("major", ("dt", "dn")),
    "point": TableSpec("point", ("dt", "dn")),
    "paper": TableSpec("paper", ("dt", "dn")),
    "chapter_list": TableSpec("chapter_list", ("dt", "dn")),
    "point_question": TableSpec("point_question", ("dt", "dn")),
    "course": TableSpec("course", ("dt", "dn")),
    "course_subject": TableSpec("course_subject", ("dt", "dn")),
    "quiz_website": TableSpec("quiz_website", ("dt", "dn")),
    "business": TableSpec("business", ("dt", "dn")),
    "center_paper": TableSpec("center_paper", ("dt", "dn")),
    "center": TableSpec("center", ("dt", "dn")),
    "question_type": TableSpec("question_type", ("dt", "dn")),
    "member_profile": TableSpec("member_profile", ("dt", "dn")),
    "payment_history": TableSpec("payment_history", ("end_time", "dn")),
    "answer_detail": TableSpec("answer_detail", ("dt", "dn")),
    "chapter_dimension": TableSpec("chapter_dimension", ("dt", "dn")),
    "course_dimension": TableSpec("course_dimension", ("dt", "dn")),
    "major_dimension": TableSpec("major_dimension", ("dt", "dn")),
    "paper_dimension": TableSpec("paper_dimension", ("dt", "dn")),
    "question_dimension": TableSpec("question_dimension", ("dt", "dn")),
    "answer_detail_wide": TableSpec("answer_detail_wide", ("dt", "dn")),
}
