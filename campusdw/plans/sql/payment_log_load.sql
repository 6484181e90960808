-- needs: typed_payments
SELECT * FROM typed_payments
