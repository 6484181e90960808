-- Question-bank rows with full and partial marks as decimal(10,1).
typed_questions AS (
  SELECT questionid, parentid, questypeid, quesviewtype, content, answer, analysis, limitminute,
         CASE WHEN regexp_full_match(score, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(score AS DECIMAL(10,1)) END AS score,
         CASE WHEN regexp_full_match(splitscore, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(splitscore AS DECIMAL(10,1)) END
           AS splitscore,
         status, optnum, lecture, creator, createtime, modifystatus, attanswer, questag, vanalysisaddr, difficulty,
         quesskill, vdeoaddr, dt, dn
  FROM questions)
