-- Payment rows that fail a check, with the sorted reasons.
checked AS (
  SELECT p.*,
         CASE WHEN regexp_full_match(p.paymoney, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(p.paymoney AS DECIMAL(10,4)) END AS amount,
         EXISTS (SELECT 1 FROM vip_levels v WHERE v.vip_id = p.vip_id AND v.dn = p.dn) AS known_tier,
         EXISTS (SELECT 1 FROM members m WHERE m.uid = p.uid AND m.dn = p.dn) AS known_member
  FROM payments p)
SELECT uid, paymoney, siteid, vip_id, dt, dn, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN amount IS NULL THEN 'bad_amount' END,
      CASE WHEN amount < 0 THEN 'refund' END,
      CASE WHEN NOT known_member THEN 'unknown_member' END,
      CASE WHEN NOT known_tier THEN 'unknown_tier' END], lambda x: x IS NOT NULL) AS reasons
  FROM checked)
WHERE len(reasons) > 0
