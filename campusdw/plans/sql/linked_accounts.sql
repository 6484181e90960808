-- Groups of accounts that share a phone, email or qq, directly or through other accounts.
WITH RECURSIVE logged AS (
  SELECT {'uid': uid, 'dn': dn} AS account, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
         trim(translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS email, trim(qq, ' ') AS qq
  FROM members),
contact AS (
  SELECT account, 'phone' AS kind, right(digits, 11) AS value FROM logged WHERE length(digits) >= 11
  UNION SELECT account, 'email', email FROM logged WHERE email != ''
  UNION SELECT account, 'qq', qq FROM logged WHERE qq != ''),
linked AS (SELECT DISTINCT a.account AS one, b.account AS other FROM contact a JOIN contact b USING (kind, value)),
reached AS (
  SELECT one, other FROM linked
  UNION SELECT r.one, l.other FROM reached r JOIN linked l ON r.other = l.one)
SELECT one.uid AS uid, one.dn AS dn, min(other).uid AS group_uid, min(other).dn AS group_dn, count(*) AS accounts
FROM reached GROUP BY one HAVING count(*) > 1
