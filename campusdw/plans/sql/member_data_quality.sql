-- Member-log rows per load day and site with repeats and unusable fields.
grouped AS (SELECT *, count(*) AS n FROM members GROUP BY ALL),
flagged AS (
  SELECT g.*, EXISTS (SELECT 1 FROM base_ads a WHERE a.adid = g.ad_id AND a.dn = g.dn) AS known_ad FROM grouped g)
SELECT dt, dn, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeats,
       CAST(coalesce(sum(n) FILTER (WHERE fullname IS NULL OR trim(fullname) = ''), 0) AS BIGINT) AS bad_name,
       CAST(coalesce(sum(n) FILTER (WHERE phone IS NULL OR NOT regexp_full_match(phone, '[0-9]{11}')), 0) AS BIGINT)
         AS bad_phone,
       CAST(coalesce(sum(n) FILTER (WHERE NOT known_ad), 0) AS BIGINT) AS unknown_ad
FROM flagged GROUP BY dt, dn
