-- Inserts, updates and deletes between consecutive question-bank load days, per site.
q AS (SELECT DISTINCT * FROM questions),
days AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev_dt FROM (SELECT DISTINCT dt FROM q)),
cur AS (SELECT q.*, d.prev_dt FROM q JOIN days d ON q.dt = d.dt WHERE d.prev_dt IS NOT NULL),
prev AS (SELECT q.*, d.dt AS next_dt FROM q JOIN days d ON q.dt = d.prev_dt),
paired AS (
  SELECT coalesce(c.questionid, p.questionid) AS questionid, coalesce(c.dn, p.dn) AS dn,
         coalesce(c.dt, p.next_dt) AS dt,
         CASE WHEN p.questionid IS NULL THEN 'insert' WHEN c.questionid IS NULL THEN 'delete'
              WHEN (c.parentid, c.questypeid, c.quesviewtype, c.content, c.answer, c.analysis, c.limitminute, c.score,
                    c.splitscore, c.status, c.optnum, c.lecture, c.creator, c.createtime, c.modifystatus, c.attanswer,
                    c.questag, c.vanalysisaddr, c.difficulty, c.quesskill, c.vdeoaddr)
                   IS DISTINCT FROM
                   (p.parentid, p.questypeid, p.quesviewtype, p.content, p.answer, p.analysis, p.limitminute, p.score,
                    p.splitscore, p.status, p.optnum, p.lecture, p.creator, p.createtime, p.modifystatus, p.attanswer,
                    p.questag, p.vanalysisaddr, p.difficulty, p.quesskill, p.vdeoaddr)
              THEN 'update' END AS change_type
  FROM cur c FULL OUTER JOIN prev p ON c.questionid = p.questionid AND c.dn = p.dn AND c.dt = p.next_dt)
SELECT * FROM paired WHERE change_type IS NOT NULL
