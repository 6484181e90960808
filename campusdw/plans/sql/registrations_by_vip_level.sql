-- needs: member_profile
-- Profile rows per vip_level, load day and site, over every profile day.
SELECT vip_level, count(*) AS num, dt, dn FROM profile_all GROUP BY vip_level, dt, dn
