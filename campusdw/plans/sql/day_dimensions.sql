-- The newest answer day's catalogs and lookups, and the five dimensions joined from them.
run_day AS (SELECT max(dt) AS d FROM answers),
cat_chapters AS (SELECT DISTINCT * FROM chapters WHERE dt = (SELECT d FROM run_day)),
cat_site_courses AS (
  SELECT sitecourseid, siteid, courseid, sitecoursename, coursechapter, sequence, status, creator, createtime,
         helpparperstatus AS helppaperstatus, servertype, boardid, showstatus, dt, dn
  FROM (SELECT DISTINCT * FROM site_courses WHERE dt = (SELECT d FROM run_day))),
cat_majors AS (SELECT DISTINCT * FROM majors WHERE dt = (SELECT d FROM run_day)),
cat_paper_views AS (
  SELECT *, '-' AS conteststarttime, '-' AS contestendtime, '-' AS status
  FROM (SELECT DISTINCT * FROM paper_views WHERE dt = (SELECT d FROM run_day))),
cat_questions AS (
  SELECT questionid, parentid, questypeid, quesviewtype, content, answer, analysis, limitminute,
         CASE WHEN regexp_full_match(score, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(score AS DECIMAL(10,1)) END AS score,
         CASE WHEN regexp_full_match(splitscore, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(splitscore AS DECIMAL(10,1)) END
           AS splitscore,
         status, optnum, lecture, creator, createtime, modifystatus, attanswer, questag, vanalysisaddr, difficulty,
         quesskill, vdeoaddr, dt, dn
  FROM (SELECT DISTINCT * FROM questions WHERE dt = (SELECT d FROM run_day))),
day_answers AS (
  SELECT userid, paperviewid, chapterid, sitecourseid, questionid, majorid, useranswer, istrue, lasttime, opertype,
         CASE WHEN regexp_full_match(spendtime, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(spendtime AS DECIMAL(12,2)) END
           AS spendtime,
         CASE WHEN regexp_full_match(score, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(score AS DECIMAL(10,1)) END AS score,
         question_answer AS user_question_answer, dt, dn
  FROM answers WHERE dt = (SELECT d FROM run_day)),
lk_points AS (
  SELECT pointid, pointname, pointyear, chapter, excisenum, pointlistid, chapterid, pointdescribe, pointlevel, typelist,
         CASE WHEN regexp_full_match(score, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(score AS DECIMAL(10,1)) END AS score,
         thought, remid, pointnamelist, '-' AS typelistids, pointlist, dt, dn
  FROM points WHERE dt = (SELECT d FROM run_day)),
lk_chapter_lists AS (
  SELECT id AS chapterlistid, name AS chapterlistname, chapterallnum, status, dt, dn
  FROM quiz_lookups WHERE log = 'chapter_lists' AND dt = (SELECT d FROM run_day)),
lk_point_questions AS (
  SELECT DISTINCT pointid, questionid, questype, dt, dn FROM point_questions WHERE dt = (SELECT d FROM run_day)),
lk_courses AS (
  SELECT id AS courseid, name AS coursename, majorid, isadvc, chapterlistid, pointlistid, dt, dn
  FROM quiz_lookups WHERE log = 'courses' AND dt = (SELECT d FROM run_day)),
lk_course_subjects AS (
  SELECT id AS courseeduid, courseid, edusubjectid, dt, dn
  FROM quiz_lookups WHERE log = 'course_subjects' AND dt = (SELECT d FROM run_day)),
lk_quiz_websites AS (
  SELECT id AS siteid, name AS sitename, domain, multicastserver, templateserver, multicastgateway, multicastport, dt, dn
  FROM quiz_lookups WHERE log = 'quiz_websites' AND dt = (SELECT d FROM run_day)),
lk_businesses AS (
  SELECT id AS businessid, name AS businessname, sequence, dt, dn
  FROM quiz_lookups WHERE log = 'businesses' AND dt = (SELECT d FROM run_day)),
lk_papers AS (
  SELECT id AS paperid, name AS papername, papercatid, courseid, paperyear, suitnum,
         CASE WHEN regexp_full_match(totalscore, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(totalscore AS DECIMAL(10,1)) END AS totalscore,
         chapterid, chapterlistid, dt, dn
  FROM quiz_lookups WHERE log = 'papers' AND dt = (SELECT d FROM run_day)),
lk_centers AS (
  SELECT id AS centerid, name AS centername, centeryear, centertype, provideuser, centerviewtype, stage, dt, dn
  FROM quiz_lookups WHERE log = 'centers' AND dt = (SELECT d FROM run_day)),
lk_center_papers AS (
  SELECT DISTINCT paperviewid, centerid, sequence, dt, dn FROM center_papers WHERE dt = (SELECT d FROM run_day)),
lk_question_types AS (
  SELECT id AS questypeid, name AS viewtypename, description, papertypename, splitscoretype, dt, dn
  FROM quiz_lookups WHERE log = 'question_types' AND dt = (SELECT d FROM run_day)),
dim_chapter AS (
  SELECT c.chapterid, c.chapterlistid, c.chaptername, c.sequence, c.showstatus, l.status, c.creator AS chapter_creator,
         c.createtime AS chapter_createtime, c.courseid AS chapter_courseid, c.chapternum, l.chapterallnum,
         c.outchapterid, l.chapterlistname, p.pointid, q.questionid, q.questype, p.pointname, p.pointyear, p.chapter,
         p.excisenum, p.pointlistid, p.pointdescribe, p.pointlevel, p.typelist, p.score AS point_score, p.thought,
         p.remid, p.pointnamelist, p.typelistids, p.pointlist, c.dt, c.dn
  FROM cat_chapters c
  JOIN lk_chapter_lists l ON c.chapterlistid = l.chapterlistid AND c.dn = l.dn AND c.dt = l.dt
  JOIN lk_points p ON c.chapterid = p.chapterid AND c.dn = p.dn AND c.dt = p.dt
  JOIN lk_point_questions q ON p.pointid = q.pointid AND p.dn = q.dn AND p.dt = q.dt),
dim_course AS (
  SELECT s.sitecourseid, s.siteid, s.courseid, s.sitecoursename, s.coursechapter, s.sequence, s.status,
         s.creator AS sitecourse_creator, s.createtime AS sitecourse_createtime, s.helppaperstatus, s.servertype,
         s.boardid, s.showstatus, c.majorid, c.coursename, c.isadvc, c.chapterlistid, c.pointlistid, e.courseeduid,
         e.edusubjectid, s.dt, s.dn
  FROM cat_site_courses s
  JOIN lk_courses c ON s.courseid = c.courseid AND s.dn = c.dn AND s.dt = c.dt
  JOIN lk_course_subjects e ON s.courseid = e.courseid AND s.dn = e.dn AND s.dt = e.dt),
dim_major AS (
  SELECT m.majorid, m.businessid, m.siteid, m.majorname, m.shortname, m.status, m.sequence, m.creator AS major_creator,
         m.createtime AS major_createtime, b.businessname, w.sitename, w.domain, w.multicastserver, w.templateserver,
         w.multicastgateway, w.multicastport, m.dt, m.dn
  FROM cat_majors m
  JOIN lk_quiz_websites w ON m.siteid = w.siteid AND m.dn = w.dn AND m.dt = w.dt
  JOIN lk_businesses b ON m.businessid = b.businessid AND m.dn = b.dn AND m.dt = b.dt),
dim_paper AS (
  SELECT v.paperviewid, v.paperid, v.paperviewname, v.paperparam, v.openstatus, v.explainurl, v.iscontest,
         v.contesttime, v.conteststarttime, v.contestendtime, v.contesttimelimit, v.dayiid, v.status,
         v.creator AS paper_view_creator, v.createtime AS paper_view_createtime, v.paperviewcatid, v.modifystatus,
         v.description, v.paperuse, v.paperdifficult, v.testreport, v.paperuseshow, cp.centerid, cp.sequence,
         ce.centername, ce.centeryear, ce.centertype, ce.provideuser, ce.centerviewtype, ce.stage, p.papercatid,
         p.courseid, p.paperyear, p.suitnum, p.papername, p.totalscore, p.chapterid, p.chapterlistid, v.dt, v.dn
  FROM cat_paper_views v
  LEFT JOIN lk_center_papers cp ON v.paperviewid = cp.paperviewid AND v.dn = cp.dn AND v.dt = cp.dt
  LEFT JOIN lk_centers ce ON cp.centerid = ce.centerid AND cp.dn = ce.dn AND cp.dt = ce.dt
  JOIN lk_papers p ON v.paperid = p.paperid AND v.dn = p.dn AND v.dt = p.dt),
dim_question AS (
  SELECT q.questionid, q.parentid, q.questypeid, q.quesviewtype, q.content, q.answer, q.analysis, q.limitminute,
         q.score, q.splitscore, q.status, q.optnum, q.lecture, q.creator, q.createtime, q.modifystatus, q.attanswer,
         q.questag, q.vanalysisaddr, q.difficulty, q.quesskill, q.vdeoaddr, t.viewtypename, t.description,
         t.papertypename, t.splitscoretype, q.dt, q.dn
  FROM cat_questions q
  JOIN lk_question_types t ON q.questypeid = t.questypeid AND q.dn = t.dn AND q.dt = t.dt)
