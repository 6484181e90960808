-- needs: masked_members
-- Latest masked row per member and site.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY dt DESC NULLS LAST, regupdatetime DESC NULLS LAST,
    lastlogin DESC NULLS LAST,
    CAST(uid AS VARCHAR) NULLS FIRST, CAST(ad_id AS VARCHAR) NULLS FIRST, birthday NULLS FIRST, email NULLS FIRST,
    fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST,
    password NULLS FIRST, paymoney NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST,
    regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, dt NULLS FIRST,
    dn NULLS FIRST) AS rn
  FROM masked_members) WHERE rn = 1
