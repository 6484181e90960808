-- needs: decoded_registrations
-- Registered members per channel and site, how many ever paid, and the share.
channel AS (
  SELECT uid, dn, regsourcename FROM (
    SELECT uid, dn, regsourcename,
           row_number() OVER (PARTITION BY uid, dn ORDER BY dt DESC, regsourcename NULLS FIRST) AS rn
    FROM decoded_registrations) WHERE rn = 1),
counts AS (
  SELECT c.regsourcename, c.dn, count(*) AS members,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM payments p WHERE p.uid = c.uid AND p.dn = c.dn)) AS payers
  FROM channel c GROUP BY c.regsourcename, c.dn)
SELECT regsourcename, dn, members, payers,
       CAST(CAST((200 * payers + members) // (2 * members) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(4,2)) AS share
FROM counts
