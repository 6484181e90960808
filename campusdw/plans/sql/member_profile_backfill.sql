-- needs: member_profile
-- The profile of every load day, report-facing columns.
SELECT uid, dn, dt, regsourcename, appregurl, sitename, adname, memberlevel, paymoney, vip_level FROM profile_all
