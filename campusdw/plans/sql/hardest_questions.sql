SELECT dn, CAST(position AS INTEGER) AS position, questionid, wrong, flagged, dt FROM (
  SELECT *, row_number() OVER (PARTITION BY dn ORDER BY wrong DESC, questionid) AS position FROM (
    SELECT questionid, dn, dt, count(*) FILTER (WHERE question_answer = '0') AS wrong,
           count(*) FILTER (WHERE question_answer IN ('0', '1')) AS flagged
    FROM answers WHERE dt = (SELECT max(dt) FROM answers) GROUP BY questionid, dn, dt)
  WHERE wrong > 0)
WHERE position <= 10
