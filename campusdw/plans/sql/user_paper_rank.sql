-- needs: user_paper_totals_cte
SELECT userid, paperviewid, dn, total_score,
       CAST(dense_rank() OVER (PARTITION BY paperviewid, dn ORDER BY total_score DESC NULLS LAST) AS INTEGER) AS rank, dt
FROM user_totals
