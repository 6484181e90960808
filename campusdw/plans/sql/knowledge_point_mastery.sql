-- Right and wrong answers per examinee and knowledge point, over all load days.
WITH marked AS (
  SELECT userid, questionid, question_answer, dt, dn FROM answers
  WHERE userid IS NOT NULL AND question_answer IN ('0', '1')),
counted AS (
  SELECT a.userid, l.pointid, a.dn, count(*) FILTER (a.question_answer = '1') AS correct,
         count(*) FILTER (a.question_answer = '0') AS uncorrect
  FROM marked a
  JOIN (SELECT DISTINCT pointid, questionid, dt, dn FROM point_questions) l
    ON a.questionid = l.questionid AND a.dt = l.dt AND a.dn = l.dn
  GROUP BY a.userid, l.pointid, a.dn),
named AS (
  SELECT pointid, dn, pointname FROM points
  QUALIFY row_number() OVER (PARTITION BY pointid, dn ORDER BY dt DESC) = 1)
SELECT c.userid, c.pointid, c.dn, n.pointname, c.correct, c.uncorrect,
       CAST(floor((200 * c.correct + c.correct + c.uncorrect) / (2.0 * (c.correct + c.uncorrect))) / 100 AS DECIMAL(4,2)) AS rate
FROM counted c LEFT JOIN named n ON c.pointid = n.pointid AND c.dn = n.dn
