-- needs: member_profile
-- Profile rows per sitename, load day and site, over every profile day.
SELECT sitename, count(*) AS num, dt, dn FROM profile_all GROUP BY sitename, dt, dn
