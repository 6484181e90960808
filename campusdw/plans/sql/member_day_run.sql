-- needs: member_profile
-- Registration counts of the newest member load day after a member day run.
SELECT * FROM (
  SELECT 'appregurl' AS report, appregurl AS value, count(*) AS num, dt, dn FROM profile_all GROUP BY ALL
  UNION ALL SELECT 'sitename', sitename, count(*), dt, dn FROM profile_all GROUP BY ALL
  UNION ALL SELECT 'regsourcename', regsourcename, count(*), dt, dn FROM profile_all GROUP BY ALL
  UNION ALL SELECT 'adname', adname, count(*), dt, dn FROM profile_all GROUP BY ALL
  UNION ALL SELECT 'memberlevel', memberlevel, count(*), dt, dn FROM profile_all GROUP BY ALL
  UNION ALL SELECT 'vip_level', vip_level, count(*), dt, dn FROM profile_all GROUP BY ALL)
WHERE dt = (SELECT max(dt) FROM members)
