-- needs: typed_payments
SELECT dt, dn, count(*) AS payments, CAST(sum(paymoney) AS DECIMAL(30,4)) AS amount, count(DISTINCT uid) AS payers
FROM typed_payments GROUP BY dt, dn
