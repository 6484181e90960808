-- needs: answer_detail
SELECT userid, paperviewid, paperviewname, chaptername, sitecoursename, majorname, shortname, score,
       CAST(rank AS INTEGER) AS rank, dt, dn
FROM (SELECT *, dense_rank() OVER (PARTITION BY paperviewid ORDER BY score ASC NULLS FIRST) AS rank FROM answer_detail)
WHERE rank <= 3
