-- needs: member_profile
-- Profile rows per adname, load day and site, over every profile day.
SELECT adname, count(*) AS num, dt, dn FROM profile_all GROUP BY adname, dt, dn
