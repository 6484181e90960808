-- needs: payment_history
SELECT d.as_of, h.uid, h.dn, h.start_time,
       CASE WHEN h.end_time <= d.as_of THEN h.end_time ELSE DATE '9999-12-31' END AS end_time, h.paymoney, h.vip_level
FROM payment_history h JOIN payment_days d ON h.start_time <= d.as_of
