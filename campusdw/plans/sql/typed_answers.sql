-- Answers with score decimal(10,1) and time spent decimal(12,2).
typed_answers AS (
  SELECT userid, paperviewid, chapterid, sitecourseid, questionid, majorid, useranswer, istrue, lasttime, opertype,
         paperid,
         CASE WHEN regexp_full_match(spendtime, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(spendtime AS DECIMAL(12,2)) END
           AS spendtime,
         CASE WHEN regexp_full_match(score, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(score AS DECIMAL(10,1)) END
           AS score,
         question_answer, dt, dn
  FROM answers)
