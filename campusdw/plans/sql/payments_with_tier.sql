-- needs: typed_payments
-- The newest payment day's rows with their tier.
SELECT p.uid, p.paymoney, p.siteid, p.vip_id, t.vip_level, t.next_level, p.dt, p.dn
FROM typed_payments p JOIN vip_levels t ON p.vip_id = t.vip_id AND p.dn = t.dn
WHERE p.dt = (SELECT max(dt) FROM payments)
