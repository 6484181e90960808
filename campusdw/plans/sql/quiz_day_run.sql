-- needs: paper_stats
-- Paper averages and score ranges of the newest answer day after a quiz day run.
SELECT paperviewid, paperviewname, avgscore, avgspendtime, maxscore, minscore, dt, dn FROM paper_stats
