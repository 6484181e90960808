-- needs: masked_members, decoded_registrations, typed_payments
-- One wide profile row per member, site and load day.
member_pick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uid, dn, dt ORDER BY
      CAST(uid AS VARCHAR) NULLS FIRST, CAST(ad_id AS VARCHAR) NULLS FIRST, birthday NULLS FIRST, email NULLS FIRST,
      fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST,
      password NULLS FIRST, paymoney NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST,
      regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, dt NULLS FIRST,
      dn NULLS FIRST) AS rn
    FROM masked_members) WHERE rn = 1),
reg_pick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY dt DESC,
      CAST(uid AS VARCHAR) NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST,
      createtime NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST,
      regsourcename NULLS FIRST, CAST(websiteid AS VARCHAR) NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS rn
    FROM decoded_registrations) WHERE rn = 1),
ad_pick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY adid, dn ORDER BY adname NULLS FIRST) AS rn FROM base_ads)
  WHERE rn = 1),
site_pick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY siteid, dn ORDER BY sitename NULLS FIRST, siteurl NULLS FIRST,
      "delete" NULLS FIRST, createtime NULLS FIRST, creator NULLS FIRST) AS rn FROM base_websites)
  WHERE rn = 1),
tier_pick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vip_id, dn ORDER BY vip_level NULLS FIRST, start_time NULLS FIRST,
      end_time NULLS FIRST, last_modify_time NULLS FIRST, max_free NULLS FIRST, min_free NULLS FIRST,
      next_level NULLS FIRST, operator NULLS FIRST) AS rn FROM vip_levels)
  WHERE rn = 1),
pay_sum AS (
  SELECT p.uid, p.dn, CAST(sum(p.paymoney) AS DECIMAL(20,4)) AS paymoney, max(t.vip_level) AS vip_level,
         min(t.start_time) AS vip_start_time, max(t.end_time) AS vip_end_time,
         max(t.last_modify_time) AS vip_last_modify_time, max(t.next_level) AS vip_next_level, min(t.vip_id) AS vip_id
  FROM typed_payments p LEFT JOIN tier_pick t ON p.vip_id = t.vip_id AND p.dn = t.dn
  GROUP BY p.uid, p.dn),
profile_all AS (
  SELECT m.uid, m.ad_id, m.fullname, m.iconurl, m.lastlogin, m.mailaddr, m.memberlevel, m.password, ps.paymoney,
         m.phone, m.qq, m.register, m.regupdatetime, m.unitname, m.userip, m.zipcode, r.appkey, r.appregurl,
         r.bdp_uuid, r.createtime AS reg_createtime, r.domain, r.isranreg, r.regsource, r.regsourcename, a.adname,
         s.siteid, s.sitename, s.siteurl, s."delete" AS site_delete, s.createtime AS site_createtime,
         s.creator AS site_creator, ps.vip_id, ps.vip_level, ps.vip_start_time, ps.vip_end_time,
         ps.vip_last_modify_time, t.max_free AS vip_max_free, t.min_free AS vip_min_free, ps.vip_next_level,
         t.operator AS vip_operator, m.dt, m.dn
  FROM member_pick m
  LEFT JOIN reg_pick r ON m.uid = r.uid AND m.dn = r.dn
  LEFT JOIN ad_pick a ON m.ad_id = a.adid AND m.dn = a.dn
  LEFT JOIN site_pick s ON r.websiteid = s.siteid AND m.dn = s.dn
  LEFT JOIN pay_sum ps ON m.uid = ps.uid AND m.dn = ps.dn
  LEFT JOIN tier_pick t ON ps.vip_id = t.vip_id AND ps.dn = t.dn)
