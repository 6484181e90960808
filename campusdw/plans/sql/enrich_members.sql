-- needs: decoded_registrations, typed_payments
-- Row-level enrichment of the newest day's member rows.
SELECT m.uid, m.dt, m.dn, r.appregurl, r.regsourcename, r.websiteid, a.adname, s.sitename, p.paymoney, p.vip_id,
       t.vip_level
FROM members m
LEFT JOIN decoded_registrations r ON m.uid = r.uid AND m.dn = r.dn
LEFT JOIN base_ads a ON m.ad_id = a.adid AND m.dn = a.dn
LEFT JOIN base_websites s ON r.websiteid = s.siteid AND m.dn = s.dn
LEFT JOIN typed_payments p ON m.uid = p.uid AND m.dn = p.dn
LEFT JOIN vip_levels t ON p.vip_id = t.vip_id AND p.dn = t.dn
WHERE m.dt = (SELECT max(dt) FROM members)
