-- Member rows with name, phone and password masked.
masked_members AS (
  SELECT uid, ad_id, birthday, email, substring(fullname, 1, 1) || 'XX' AS fullname, iconurl, lastlogin, mailaddr,
         memberlevel, '******' AS password, paymoney,
         substring(phone, 1, 3) || '*****' || substring(phone, 9) AS phone,
         qq, register, regupdatetime, unitname, userip, zipcode, dt, dn
  FROM members)
