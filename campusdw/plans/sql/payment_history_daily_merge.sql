-- needs: payment_history
SELECT * FROM payment_history
