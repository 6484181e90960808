-- needs: typed_payments
-- Day deltas of tiered payments and the versioned history built from all of them.
payment_day_delta AS (
  SELECT p.uid, p.dn, p.dt, CAST(sum(coalesce(p.paymoney, 0)) AS DECIMAL(20,4)) AS amount,
         max(t.vip_level) AS vip_level, CAST(strptime(p.dt, '%Y%m%d') AS DATE) AS start_time
  FROM typed_payments p JOIN vip_levels t ON p.vip_id = t.vip_id AND p.dn = t.dn
  GROUP BY p.uid, p.dn, p.dt),
payment_history AS (
  SELECT uid,
         CAST(sum(amount) OVER (PARTITION BY uid, dn ORDER BY start_time
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,4)) AS paymoney,
         vip_level, start_time,
         coalesce(lead(start_time) OVER (PARTITION BY uid, dn ORDER BY start_time), DATE '9999-12-31') AS end_time,
         dn
  FROM payment_day_delta),
payment_days AS (SELECT DISTINCT CAST(strptime(dt, '%Y%m%d') AS DATE) AS as_of FROM payments)
