-- Pairs of examinees with at least two equal wrong answers in a paper view.
WITH tried AS (SELECT DISTINCT paperviewid, dn, userid, questionid FROM answers WHERE userid IS NOT NULL),
wrong AS (
  SELECT DISTINCT paperviewid, dn, userid, questionid, useranswer FROM answers
  WHERE userid IS NOT NULL AND question_answer = '0' AND trim(useranswer, ' ') != ''),
pairs AS (
  SELECT paperviewid, dn, a.userid AS userid_a, b.userid AS userid_b, count(DISTINCT questionid) AS shared_wrong
  FROM wrong a JOIN wrong b USING (paperviewid, dn, questionid, useranswer)
  WHERE a.userid < b.userid GROUP BY ALL HAVING count(DISTINCT questionid) > 1),
both_sides AS (
  SELECT p.paperviewid, p.dn, userid_a, userid_b, count(*) AS both_answered
  FROM pairs p
  JOIN tried a ON a.paperviewid = p.paperviewid AND a.dn = p.dn AND a.userid = userid_a
  JOIN tried b ON b.paperviewid = p.paperviewid AND b.dn = p.dn AND b.userid = userid_b AND b.questionid = a.questionid
  GROUP BY ALL)
SELECT paperviewid, dn, userid_a, userid_b, shared_wrong, both_answered, shared_wrong / both_answered AS share
FROM pairs JOIN both_sides USING (paperviewid, dn, userid_a, userid_b)
