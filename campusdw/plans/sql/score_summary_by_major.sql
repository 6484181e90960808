-- needs: answer_detail
SELECT majorid, majorname, shortname, dn, count(*) AS rows, count(DISTINCT userid) AS examinees,
       CASE WHEN count(score) > 0 THEN TRY_CAST(CAST(
         CASE WHEN sum(score) < 0
              THEN -((2 * CAST(-sum(score) * 10 AS HUGEINT) + count(score)) // (2 * count(score)))
              ELSE (2 * CAST(sum(score) * 10 AS HUGEINT) + count(score)) // (2 * count(score)) END
         AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) END AS avgscore,
       count(*) FILTER (WHERE score >= 60) AS passing, dt
FROM answer_detail GROUP BY majorid, majorname, shortname, dn, dt
