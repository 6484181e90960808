-- Registrations with the channel name decoded from the source code.
decoded_registrations AS (
  SELECT uid, appkey, appregurl, bdp_uuid, createtime, domain, isranreg, regsource,
         CASE WHEN regsource = '1' THEN 'PC' WHEN regsource = '2' THEN 'MOBILE' WHEN regsource = '3' THEN 'APP'
              WHEN regsource = '4' THEN 'WECHAT' ELSE 'other' END AS regsourcename,
         websiteid, dt, dn
  FROM registrations)
