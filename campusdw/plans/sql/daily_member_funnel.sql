-- Distinct members per load day and site, and those registered or paying on any day.
SELECT m.dt, m.dn, count(*) AS members,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM registrations r WHERE r.uid = m.uid AND r.dn = m.dn)) AS registered,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM payments p WHERE p.uid = m.uid AND p.dn = m.dn)) AS paying
FROM (SELECT DISTINCT dt, dn, uid FROM members) m
GROUP BY m.dt, m.dn
