"""Log-to-table loads: clean each raw log into its warehouse table.

Each load is a projection of the raw rows (nothing is filtered or
deduplicated): personal fields are masked, codes decoded, money, scores and
times typed, one misspelt column renamed and placeholder columns added.
``clean_*`` functions transform a DataFrame; ``*_log_load`` jobs read the
raw table under a root folder; ``load_day`` writes one or all load days into
a warehouse folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.functions import decode_regsource, mask_name, mask_phone, parse_decimal, redact
from campusdw.sources.sinks import write_table
from campusdw.sources.specs import CLEAN_TABLES
from campusdw.sources.tables import land_raw, read_json_log, read_raw

PLACEHOLDER = "-"


def clean_members(members: DataFrame) -> DataFrame:
    """Mask name, phone and password; every other column unchanged, same order."""
    masked = {"fullname": mask_name(F.col("fullname")), "phone": mask_phone(F.col("phone")),
              "password": redact(F.col("password"))}
    return members.select(*[masked[c].alias(c) if c in masked else F.col(c) for c in members.columns])


def clean_registrations(registrations: DataFrame) -> DataFrame:
    """Insert the decoded channel name ``regsourcename`` after ``regsource``."""
    cols = []
    for c in registrations.columns:
        cols.append(F.col(c))
        if c == "regsource":
            cols.append(decode_regsource(F.col("regsource")).alias("regsourcename"))
    return registrations.select(*cols)


def clean_payments(payments: DataFrame) -> DataFrame:
    """Type ``paymoney`` as decimal(10,4); bad or oversized amounts become NULL."""
    return payments.select("uid", parse_decimal(F.col("paymoney"), 10, 4).alias("paymoney"),
                           "siteid", "vip_id", "dt", "dn")


def clean_vip_levels(vip_levels: DataFrame) -> DataFrame:
    return vip_levels.select("vip_id", "vip_level", "start_time", "end_time", "last_modify_time",
                             "max_free", "min_free", "next_level", "operator", "dn")


def clean_base_ads(base_ads: DataFrame) -> DataFrame:
    """Keep advert id, name and site only."""
    return base_ads.select("adid", "adname", "dn")


def clean_base_websites(base_websites: DataFrame) -> DataFrame:
    """All seven columns; the retired-site flag is carried, not acted on."""
    return base_websites.select("siteid", "sitename", "siteurl", "delete", "createtime", "creator", "dn")


def clean_answers(answers: DataFrame) -> DataFrame:
    """Type ``score`` as decimal(10,1) and ``spendtime`` as decimal(12,2); late rows keep their load day."""
    typed = {"score": parse_decimal(F.col("score"), 10, 1), "spendtime": parse_decimal(F.col("spendtime"), 12, 2)}
    return answers.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in answers.columns])


def clean_questions(questions: DataFrame) -> DataFrame:
    """Type full and partial marks as decimal(10,1)."""
    typed = {"score": parse_decimal(F.col("score"), 10, 1), "splitscore": parse_decimal(F.col("splitscore"), 10, 1)}
    return questions.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in questions.columns])


def clean_chapters(chapters: DataFrame) -> DataFrame:
    return chapters


def clean_site_courses(site_courses: DataFrame) -> DataFrame:
    """Correct the logged column name ``helpparperstatus`` to ``helppaperstatus`` in place."""
    return site_courses.withColumnRenamed("helpparperstatus", "helppaperstatus")


def with_placeholders(df: DataFrame, after: dict[str, list[str]]) -> DataFrame:
    """Insert '-' placeholder columns right after the named columns, replacing any logged value."""
    placed = {name for names in after.values() for name in names}
    cols = []
    for c in df.columns:
        if c in placed:
            continue
        cols.append(F.col(c))
        cols += [F.lit(PLACEHOLDER).alias(name) for name in after.get(c, [])]
    return df.select(*cols)


def with_marks(df: DataFrame, columns: list[str]) -> DataFrame:
    """Type mark columns as decimal(10,1), rounded half away from zero, in place."""
    return df.select(*[parse_decimal(F.col(c), 10, 1).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def clean_paper_views(paper_views: DataFrame) -> DataFrame:
    """Add '-' placeholders: contest start and end after ``contesttime``, ``status`` after ``dayiid``."""
    return with_placeholders(paper_views, {"contesttime": ["conteststarttime", "contestendtime"],
                                           "dayiid": ["status"]})


def clean_majors(majors: DataFrame) -> DataFrame:
    return majors


def clean_points(points: DataFrame) -> DataFrame:
    """Knowledge points: ``score`` as decimal(10,1) and a '-' ``typelistids`` after ``pointnamelist``."""
    return with_placeholders(with_marks(points, ["score"]), {"pointnamelist": ["typelistids"]})


def clean_papers(papers: DataFrame) -> DataFrame:
    """Exam papers: ``totalscore`` as decimal(10,1)."""
    return with_marks(papers, ["totalscore"])


def clean_chapter_lists(chapter_lists: DataFrame) -> DataFrame:
    """Chapter lists: a '-' ``sequence`` after ``chapterallnum``."""
    return with_placeholders(chapter_lists, {"chapterallnum": ["sequence"]})


def clean_courses(courses: DataFrame) -> DataFrame:
    """Courses: a '-' ``coursechapter`` after ``coursename``."""
    return with_placeholders(courses, {"coursename": ["coursechapter"]})


def unchanged(df: DataFrame) -> DataFrame:
    return df


# Raw log -> (cleaned table, cleaning step).
LOADS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "members": ("member", clean_members),
    "registrations": ("member_regtype", clean_registrations),
    "payments": ("payment", clean_payments),
    "vip_levels": ("vip_level", clean_vip_levels),
    "base_ads": ("base_ad", clean_base_ads),
    "base_websites": ("base_website", clean_base_websites),
    "answers": ("answer", clean_answers),
    "questions": ("question", clean_questions),
    "chapters": ("chapter", clean_chapters),
    "site_courses": ("site_course", clean_site_courses),
    "paper_views": ("paper_view", clean_paper_views),
    "majors": ("major", clean_majors),
    "points": ("point", clean_points),
    "papers": ("paper", clean_papers),
    "chapter_lists": ("chapter_list", clean_chapter_lists),
    "point_questions": ("point_question", unchanged),
    "courses": ("course", clean_courses),
    "course_subjects": ("course_subject", unchanged),
    "quiz_websites": ("quiz_website", unchanged),
    "businesses": ("business", unchanged),
    "center_papers": ("center_paper", unchanged),
    "centers": ("center", unchanged),
    "question_types": ("question_type", unchanged),
}


def clean(log: str, raw: DataFrame) -> DataFrame:
    """Apply the cleaning step of ``log`` to raw rows of that log."""
    return LOADS[log][1](raw)


def raw_day(spark: SparkSession, root: str, log: str, day: str | None = None) -> DataFrame:
    """A raw log's scan, cut to one load day when given (the cut reaches the scan)."""
    raw = read_raw(spark, root, log)
    if day is not None and "dt" in raw.columns:
        raw = raw.where(F.col("dt") == day)
    return raw


def cleaned(spark: SparkSession, root: str, log: str, day: str | None = None,
            distinct: bool = False) -> DataFrame:
    """A raw log cleaned, optionally cut to one load day (the cut reaches the scan).

    With ``distinct``, exact repeated raw rows are dropped before cleaning.
    """
    raw = raw_day(spark, root, log, day)
    if distinct:
        raw = raw.distinct()
    return LOADS[log][1](raw)


def load_log(spark: SparkSession, root: str, warehouse: str, log: str, day: str | None = None) -> None:
    """Write a cleaned log into its warehouse table.

    Day-partitioned tables replace only the (dt, dn) partitions present in
    the load (or append, for the member and advert tables); lookups replace
    the ``dn`` partitions present.
    """
    write_clean(cleaned(spark, root, log, day), warehouse, log)


def write_clean(cleaned_rows: DataFrame, warehouse: str, log: str) -> None:
    """Write cleaned rows of ``log`` into its warehouse table by the table's partitioning and mode."""
    table = CLEAN_TABLES[LOADS[log][0]]
    write_table(cleaned_rows, f"{warehouse}/{table.name}", table.partition_by, table.mode)


def load_json_log(spark: SparkSession, path: str, log: str, warehouse: str, quarantine: str) -> DataFrame:
    """Load a JSON-lines log into its warehouse table; malformed lines go to ``quarantine``.

    Returns the malformed lines that were set aside.
    """
    good, bad = read_json_log(spark, path, log)
    table = CLEAN_TABLES[LOADS[log][0]]
    write_table(LOADS[log][1](good), f"{warehouse}/{table.name}", table.partition_by, table.mode)
    bad.write.mode("append").parquet(f"{quarantine}/{table.name}")
    return spark.read.parquet(f"{quarantine}/{table.name}")


def land_json_log(spark: SparkSession, path: str, log: str, raw_root: str, quarantine: str) -> DataFrame:
    """Land a JSON-lines log as its raw table under ``raw_root``; malformed lines go to ``quarantine``.

    Rows keep their declared raw types.  Day-stamped logs replace only the
    load days present and full dumps without a day replace the sites
    present, so landing the same file again leaves the raw table unchanged.
    Malformed lines are appended to the quarantine with their log, file and
    a landing id (an audit trail, so landing a file twice lists its bad lines
    under two landings).  Returns this landing's malformed lines, read back
    from the quarantine.
    """
    good, bad = read_json_log(spark, path, log)
    land_raw(good, raw_root, log)
    landing = uuid.uuid4().hex
    folder = f"{quarantine.rstrip('/')}/malformed"
    tagged = bad.withColumn("source", F.lit(path)).withColumn("landing", F.lit(landing)).withColumn("log", F.lit(log))
    tagged.write.mode("append").partitionBy("log").parquet(folder)
    return spark.read.schema(tagged.schema).parquet(folder).where(
        (F.col("log") == log) & (F.col("landing") == landing))


def member_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned member rows of every day: name, phone and password masked."""
    return cleaned(spark, root, "members")


def registration_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Registrations of every day with the decoded channel name."""
    return cleaned(spark, root, "registrations")


def payment_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Payments of every day with amounts as decimal(10,4)."""
    return cleaned(spark, root, "payments")


def vip_level_load(spark: SparkSession, root: str) -> DataFrame:
    """The VIP tier lookup per site."""
    return cleaned(spark, root, "vip_levels")


def base_ad_load(spark: SparkSession, root: str) -> DataFrame:
    """The advert lookup: advert id, name and site."""
    return cleaned(spark, root, "base_ads")


def base_website_load(spark: SparkSession, root: str) -> DataFrame:
    """The registration-website lookup per site."""
    return cleaned(spark, root, "base_websites")


def answer_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Quiz answers of every day with score and time spent typed."""
    return cleaned(spark, root, "answers")


def question_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Question-bank dumps of every day with marks typed."""
    return cleaned(spark, root, "questions")


def chapter_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Chapter dumps of every day, unchanged."""
    return cleaned(spark, root, "chapters")


def site_course_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Site-course dumps of every day with the help-paper status column name corrected."""
    return cleaned(spark, root, "site_courses")


def paper_view_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Paper-view dumps of every day with the placeholder contest and status columns."""
    return cleaned(spark, root, "paper_views")


def major_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Major dumps of every day, unchanged."""
    return cleaned(spark, root, "majors")
