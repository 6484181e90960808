-- Payments with the amount read as a plain decimal(10,4).
typed_payments AS (
  SELECT uid,
         CASE WHEN regexp_full_match(paymoney, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(paymoney AS DECIMAL(10,4)) END
           AS paymoney,
         siteid, vip_id, dt, dn
  FROM payments)
