-- needs: answer_detail
SELECT paperviewid, unpass, pass,
       CASE WHEN pass + unpass > 0 THEN
         CAST(CAST((200 * pass + (pass + unpass)) // (2 * (pass + unpass)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(4,2))
       END AS rate, dt, dn
FROM (SELECT paperviewid, dt, dn, count(*) FILTER (WHERE score >= 0 AND score < 60) AS unpass,
             count(*) FILTER (WHERE score >= 60) AS pass, count(score) AS scored
      FROM answer_detail GROUP BY paperviewid, dt, dn)
WHERE scored > 0
