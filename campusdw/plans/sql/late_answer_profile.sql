SELECT dt, dn, CAST(date_diff('day', CAST(lasttime AS DATE), CAST(strptime(dt, '%Y%m%d') AS DATE)) AS INTEGER) AS days_late,
       count(*) AS answers
FROM answers GROUP BY ALL
