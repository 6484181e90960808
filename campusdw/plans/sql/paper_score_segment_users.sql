-- needs: answer_detail
SELECT paperviewid, paperviewname, seg, userid, count(*) AS answers, dt, dn
FROM (SELECT *, CASE WHEN score >= 0 AND score <= 20 THEN '0-20' WHEN score > 20 AND score <= 40 THEN '20-40'
                     WHEN score > 40 AND score <= 60 THEN '40-60' WHEN score > 60 AND score <= 80 THEN '60-80'
                     WHEN score > 80 AND score <= 100 THEN '80-100' END AS seg
      FROM answer_detail)
GROUP BY paperviewid, paperviewname, seg, userid, dt, dn
