-- needs: payment_history
SELECT uid, amount AS paymoney, vip_level, start_time, DATE '9999-12-31' AS end_time, dn
FROM payment_day_delta WHERE dt = (SELECT max(dt) FROM payments)
