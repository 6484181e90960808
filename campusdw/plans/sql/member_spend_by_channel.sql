-- needs: member_profile
-- Members, payers and total paid per channel, load day and site.
SELECT regsourcename, dt, dn, count(*) AS members, count(paymoney) AS payers,
       CAST(sum(paymoney) AS DECIMAL(30,4)) AS total
FROM profile_all GROUP BY regsourcename, dt, dn
