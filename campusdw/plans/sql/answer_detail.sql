-- needs: typed_answers
-- Answers star-joined to the same day's and site's catalogs (exact repeated catalog rows once).
answer_detail_all AS (
  SELECT a.userid, a.paperviewid, pv.paperviewname, pv.paperid, a.chapterid, c.chaptername, c.chapterlistid,
         a.sitecourseid, sc.sitecoursename, sc.courseid, sc.siteid, a.majorid, m.majorname, m.shortname,
         a.questionid, q.questypeid, q.answer AS question_answer, q.score AS question_score, a.useranswer, a.istrue,
         a.question_answer AS user_question_answer, a.score, a.spendtime, a.lasttime, a.dt, a.dn
  FROM typed_answers a
  JOIN (SELECT DISTINCT * FROM site_courses) sc ON a.sitecourseid = sc.sitecourseid AND a.dn = sc.dn AND a.dt = sc.dt
  JOIN (SELECT DISTINCT * FROM chapters) c ON a.chapterid = c.chapterid AND a.dn = c.dn AND a.dt = c.dt
  JOIN (SELECT DISTINCT * FROM majors) m ON a.majorid = m.majorid AND a.dn = m.dn AND a.dt = m.dt
  JOIN (SELECT DISTINCT * FROM paper_views) pv ON a.paperviewid = pv.paperviewid AND a.dn = pv.dn AND a.dt = pv.dt
  JOIN (SELECT questionid, questypeid, answer, dt, dn,
               CASE WHEN regexp_full_match(score, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(score AS DECIMAL(10,1)) END AS score
        FROM (SELECT DISTINCT * FROM questions)) q ON a.questionid = q.questionid AND a.dn = q.dn AND a.dt = q.dt),
answer_detail AS (SELECT * FROM answer_detail_all WHERE dt = (SELECT max(dt) FROM answers))
