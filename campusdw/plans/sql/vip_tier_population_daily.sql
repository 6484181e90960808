-- needs: payment_history
SELECT d.as_of, h.dn, h.vip_level, count(*) AS members
FROM payment_history h JOIN payment_days d ON h.start_time <= d.as_of AND d.as_of < h.end_time
GROUP BY d.as_of, h.dn, h.vip_level
