-- needs: typed_answers
SELECT paperviewid, dn, count(*) AS answers, count(score) AS scored, count(*) FILTER (WHERE score >= 60) AS passing,
       max(score) AS max_score
FROM typed_answers GROUP BY paperviewid, dn
