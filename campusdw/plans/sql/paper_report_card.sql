-- needs: answer_detail
SELECT paperviewid, dn, min(paperviewname) AS paperviewname, count(*) AS rows, count(DISTINCT userid) AS examinees,
       CASE WHEN count(score) > 0 THEN TRY_CAST(CAST(
         CASE WHEN sum(score) < 0
              THEN -((2 * CAST(-sum(score) * 10 AS HUGEINT) + count(score)) // (2 * count(score)))
              ELSE (2 * CAST(sum(score) * 10 AS HUGEINT) + count(score)) // (2 * count(score)) END
         AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) END AS avgscore,
       max(score) AS maxscore, min(score) AS minscore,
       CASE WHEN count(score) > 0 THEN CAST(CAST(
         (200 * count(*) FILTER (WHERE score >= 60) + count(score)) // (2 * count(score)) AS DECIMAL(18,0)) * 0.01
         AS DECIMAL(4,2)) END AS pass_share,
       dt
FROM answer_detail GROUP BY paperviewid, dn, dt
