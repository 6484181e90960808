-- needs: paper_stats
SELECT paperviewid, paperviewname, avgscore, avgspendtime, maxscore, minscore, dt, dn FROM paper_stats
