-- needs: payment_history
-- Versions that each load day opens or closes in the payment history.
SELECT start_time AS as_of, 'opened' AS change, uid, dn, start_time, DATE '9999-12-31' AS end_time, paymoney, vip_level
FROM payment_history
UNION ALL
SELECT end_time, 'closed', uid, dn, start_time, end_time, paymoney, vip_level
FROM payment_history WHERE end_time < DATE '9999-12-31'
