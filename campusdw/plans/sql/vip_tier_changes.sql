-- needs: payment_history
SELECT uid, dn, start_time, old_level, new_level FROM (
  SELECT uid, dn, start_time, lag(vip_level) OVER w AS old_level, vip_level AS new_level,
         row_number() OVER w AS n
  FROM payment_history WINDOW w AS (PARTITION BY uid, dn ORDER BY start_time))
WHERE n > 1 AND old_level IS DISTINCT FROM new_level
