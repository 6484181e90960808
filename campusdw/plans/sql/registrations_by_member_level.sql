-- needs: member_profile
-- Profile rows per memberlevel, load day and site, over every profile day.
SELECT memberlevel, count(*) AS num, dt, dn FROM profile_all GROUP BY memberlevel, dt, dn
