-- needs: payment_history
-- Versions in force on the newest payment day.
SELECT uid, dn, paymoney, vip_level, start_time FROM payment_history
WHERE start_time <= (SELECT max(as_of) FROM payment_days) AND (SELECT max(as_of) FROM payment_days) < end_time
