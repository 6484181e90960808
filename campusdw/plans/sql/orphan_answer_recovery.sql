-- needs: typed_answers
-- Answers that their own day's catalogs drop, joined to the nearest dump of each catalog that has the row.
days AS (SELECT DISTINCT dt AS day FROM answers),
course_for AS MATERIALIZED (
  SELECT day, dump, sitecourseid, dn, sitecoursename, courseid, siteid
  FROM (SELECT DISTINCT * FROM site_courses)
  JOIN (SELECT sitecourseid, dn, day, coalesce(max(dt) FILTER (WHERE dt <= day), min(dt)) AS dump
        FROM site_courses, days GROUP BY ALL) USING (sitecourseid, dn)
  WHERE dt = dump),
chapter_for AS MATERIALIZED (
  SELECT day, dump, chapterid, dn, chaptername, chapterlistid
  FROM (SELECT DISTINCT * FROM chapters)
  JOIN (SELECT chapterid, dn, day, coalesce(max(dt) FILTER (WHERE dt <= day), min(dt)) AS dump
        FROM chapters, days GROUP BY ALL) USING (chapterid, dn)
  WHERE dt = dump),
major_for AS MATERIALIZED (
  SELECT day, dump, majorid, dn, majorname, shortname
  FROM (SELECT DISTINCT * FROM majors)
  JOIN (SELECT majorid, dn, day, coalesce(max(dt) FILTER (WHERE dt <= day), min(dt)) AS dump
        FROM majors, days GROUP BY ALL) USING (majorid, dn)
  WHERE dt = dump),
view_for AS MATERIALIZED (
  SELECT day, dump, paperviewid, dn, paperviewname, paperid
  FROM (SELECT DISTINCT * FROM paper_views)
  JOIN (SELECT paperviewid, dn, day, coalesce(max(dt) FILTER (WHERE dt <= day), min(dt)) AS dump
        FROM paper_views, days GROUP BY ALL) USING (paperviewid, dn)
  WHERE dt = dump),
question_for AS MATERIALIZED (
  SELECT day, dump, questionid, dn, questypeid, answer, score
  FROM (SELECT DISTINCT * FROM questions)
  JOIN (SELECT questionid, dn, day, coalesce(max(dt) FILTER (WHERE dt <= day), min(dt)) AS dump
        FROM questions, days GROUP BY ALL) USING (questionid, dn)
  WHERE dt = dump)
SELECT a.userid, a.paperviewid, v.paperviewname, v.paperid, a.chapterid, c.chaptername, c.chapterlistid,
       a.sitecourseid, s.sitecoursename, s.courseid, s.siteid, a.majorid, m.majorname, m.shortname,
       a.questionid, q.questypeid, q.answer AS question_answer,
       CASE WHEN regexp_full_match(q.score, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(q.score AS DECIMAL(10,1)) END
         AS question_score,
       a.useranswer, a.istrue, a.question_answer AS user_question_answer, a.score, a.spendtime, a.lasttime, a.dt, a.dn
FROM typed_answers a
JOIN course_for s ON s.sitecourseid = a.sitecourseid AND s.dn = a.dn AND s.day = a.dt
JOIN chapter_for c ON c.chapterid = a.chapterid AND c.dn = a.dn AND c.day = a.dt
JOIN major_for m ON m.majorid = a.majorid AND m.dn = a.dn AND m.day = a.dt
JOIN view_for v ON v.paperviewid = a.paperviewid AND v.dn = a.dn AND v.day = a.dt
JOIN question_for q ON q.questionid = a.questionid AND q.dn = a.dn AND q.day = a.dt
WHERE len(list_filter([s.dump, c.dump, m.dump, v.dump, q.dump], lambda dump: dump <> a.dt)) > 0
