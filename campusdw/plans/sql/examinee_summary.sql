-- needs: typed_answers
SELECT userid, dn, count(DISTINCT dt) AS days, count(DISTINCT paperviewid) AS papers, count(*) AS answers,
       CASE WHEN count(score) > 0 THEN CAST(sum(score) AS DOUBLE) / count(score) END AS avg_score,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM typed_answers WHERE userid IS NOT NULL GROUP BY userid, dn
