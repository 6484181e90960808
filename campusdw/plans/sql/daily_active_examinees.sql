SELECT dt, dn, count(DISTINCT userid) AS examinees, count(*) AS answers, count(DISTINCT paperviewid) AS papers
FROM answers GROUP BY dt, dn
