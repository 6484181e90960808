-- Per user, paper view and site totals on the newest answer day (fragment).
user_totals AS (
  SELECT userid, paperviewid, dn, count(DISTINCT questionid) AS questions, count(*) AS answers,
         CAST(sum(score) AS DECIMAL(20,1)) AS total_score, CAST(sum(spendtime) AS DECIMAL(22,2)) AS total_spend, dt
  FROM (SELECT userid, paperviewid, questionid, dt, dn,
               CASE WHEN regexp_full_match(score, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(score AS DECIMAL(10,1)) END
                 AS score,
               CASE WHEN regexp_full_match(spendtime, '[+-]?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(spendtime AS DECIMAL(12,2)) END AS spendtime
        FROM (SELECT DISTINCT * FROM answers WHERE dt = (SELECT max(dt) FROM answers)))
  WHERE userid IS NOT NULL
  GROUP BY userid, paperviewid, dn, dt)
