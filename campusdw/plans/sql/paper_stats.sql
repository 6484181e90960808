-- needs: answer_detail
-- Exact means rounded half away from zero, and score extremes, per paper view name and site.
paper_stats AS (
  SELECT paperviewid, paperviewname, dt, dn,
         CASE WHEN count(score) > 0 THEN TRY_CAST(CAST(
           CASE WHEN sum(score) < 0
                THEN -((2 * CAST(-sum(score) * 10 AS HUGEINT) + count(score)) // (2 * count(score)))
                ELSE (2 * CAST(sum(score) * 10 AS HUGEINT) + count(score)) // (2 * count(score)) END
           AS DECIMAL(18,0)) * 0.1 AS DECIMAL(4,1)) END AS avgscore,
         CASE WHEN count(spendtime) > 0 THEN TRY_CAST(CAST(
           CASE WHEN sum(spendtime) < 0
                THEN -((2 * CAST(-sum(spendtime) * 100 AS HUGEINT) + 10 * count(spendtime)) // (20 * count(spendtime)))
                ELSE (2 * CAST(sum(spendtime) * 100 AS HUGEINT) + 10 * count(spendtime)) // (20 * count(spendtime)) END
           AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) END AS avgspendtime,
         max(score) AS maxscore, min(score) AS minscore
  FROM answer_detail GROUP BY paperviewid, paperviewname, dt, dn)
