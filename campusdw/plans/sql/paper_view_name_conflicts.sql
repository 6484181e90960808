SELECT paperviewid, dt, list_sort(list_distinct(list(paperviewname))) AS names, count(DISTINCT dn) AS sites
FROM paper_views GROUP BY paperviewid, dt
HAVING count(DISTINCT paperviewname) > 1
