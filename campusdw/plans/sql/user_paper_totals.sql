-- needs: user_paper_totals_cte
SELECT userid, paperviewid, dn, questions, answers, total_score, total_spend, dt FROM user_totals
