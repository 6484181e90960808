SELECT date_trunc('hour', lasttime) AS window_start, dn, count(*) AS answers, count(DISTINCT userid) AS examinees
FROM answers GROUP BY ALL
