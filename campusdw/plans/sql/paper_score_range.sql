-- needs: paper_stats
SELECT paperviewid, paperviewname, maxscore, minscore, dt, dn FROM paper_stats
