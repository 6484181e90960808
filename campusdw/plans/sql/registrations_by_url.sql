-- needs: member_profile
-- Profile rows per appregurl, load day and site, over every profile day.
SELECT appregurl, count(*) AS num, dt, dn FROM profile_all GROUP BY appregurl, dt, dn
