-- needs: member_profile
-- Profile rows per regsourcename, load day and site, over every profile day.
SELECT regsourcename, count(*) AS num, dt, dn FROM profile_all GROUP BY regsourcename, dt, dn
