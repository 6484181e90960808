-- needs: paper_stats
SELECT paperviewid, paperviewname, avgscore, avgspendtime, dt, dn FROM paper_stats
