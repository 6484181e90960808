-- Newest day's answers missing a same-day, same-site row in at least one catalog.
day_answers AS (SELECT * FROM answers WHERE dt = (SELECT max(dt) FROM answers)),
flagged AS (
  SELECT a.userid, a.paperviewid, a.questionid, a.sitecourseid, a.chapterid, a.majorid, a.lasttime, a.dt, a.dn,
    list_filter([
      CASE WHEN NOT EXISTS (SELECT 1 FROM chapters c WHERE c.chapterid = a.chapterid AND c.dn = a.dn AND c.dt = a.dt)
           THEN 'chapter' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM majors m WHERE m.majorid = a.majorid AND m.dn = a.dn AND m.dt = a.dt)
           THEN 'major' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM paper_views p WHERE p.paperviewid = a.paperviewid AND p.dn = a.dn
                            AND p.dt = a.dt) THEN 'paper_view' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM questions q WHERE q.questionid = a.questionid AND q.dn = a.dn AND q.dt = a.dt)
           THEN 'question' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM site_courses s WHERE s.sitecourseid = a.sitecourseid AND s.dn = a.dn
                            AND s.dt = a.dt) THEN 'site_course' END], lambda x: x IS NOT NULL) AS missing
  FROM day_answers a)
SELECT * FROM flagged WHERE len(missing) > 0
