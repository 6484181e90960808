-- Members of each registration day who answered questions n days later, per site.
WITH cohorts AS (SELECT uid, dn, min(dt) AS cohort_dt FROM registrations GROUP BY uid, dn),
sizes AS (SELECT cohort_dt, dn, count(*) AS members FROM cohorts GROUP BY cohort_dt, dn),
active AS (
  SELECT c.cohort_dt, c.dn, CAST(date_diff('day', strptime(c.cohort_dt, '%Y%m%d')::DATE, a.lasttime::DATE) AS INTEGER)
           AS day_number, count(DISTINCT c.uid) AS active
  FROM cohorts c JOIN answers a ON a.userid = c.uid AND a.dn = c.dn
  GROUP BY ALL)
SELECT a.cohort_dt, a.dn, a.day_number, s.members, a.active, a.active / s.members AS share
FROM active a JOIN sizes s ON a.cohort_dt = s.cohort_dt AND a.dn = s.dn
WHERE a.day_number >= 0
