-- needs: answer_detail
per_name AS (
  SELECT paperviewid, paperviewname, dt, dn,
         count(*) FILTER (WHERE score >= 0 AND score <= 60) AS unpass,
         count(*) FILTER (WHERE score >= 60) AS pass_name
  FROM answer_detail GROUP BY paperviewid, paperviewname, dt, dn),
both_sides AS (
  SELECT *, CAST(sum(pass_name) OVER (PARTITION BY paperviewid, dn) AS BIGINT) AS pass FROM per_name)
SELECT paperviewid, paperviewname, unpass, pass,
       CAST(CAST((200 * pass + (pass + unpass)) // (2 * (pass + unpass)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(4,2)) AS rate,
       dt, dn
FROM both_sides WHERE unpass > 0 AND pass > 0
