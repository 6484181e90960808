grouped AS (SELECT *, count(*) AS n FROM answers GROUP BY ALL),
scored AS (
  SELECT *, CASE WHEN regexp_full_match(score, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(score AS DECIMAL(10,1)) END
              AS parsed
  FROM grouped)
SELECT dt, dn, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeats,
       CAST(coalesce(sum(n) FILTER (WHERE parsed IS NULL), 0) AS BIGINT) AS bad_score,
       CAST(coalesce(sum(n) FILTER (WHERE parsed < 0 OR parsed > 100), 0) AS BIGINT) AS out_of_range,
       CAST(coalesce(sum(n) FILTER (WHERE userid IS NULL), 0) AS BIGINT) AS null_user,
       CAST(coalesce(sum(n) FILTER (WHERE CAST(lasttime AS DATE) < CAST(strptime(dt, '%Y%m%d') AS DATE)), 0) AS BIGINT)
         AS late
FROM scored GROUP BY dt, dn
