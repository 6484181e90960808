-- needs: member_profile
-- Three highest paying profile rows per site and member level.
SELECT uid, memberlevel, register, appregurl, regsourcename, adname, sitename, vip_level, paymoney,
       CAST(rownumber AS INTEGER) AS rownumber, dt, dn
FROM (SELECT *, row_number() OVER (PARTITION BY dn, memberlevel ORDER BY paymoney DESC NULLS LAST, uid, dt) AS rownumber
      FROM profile_all)
WHERE rownumber <= 3
