-- needs: answer_detail
SELECT questionid, uncorrect, correct,
       CAST(CAST((200 * correct + (correct + uncorrect)) // (2 * (correct + uncorrect)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(4,2)) AS rate, dt, dn
FROM (SELECT questionid, dt, dn, count(*) FILTER (WHERE user_question_answer = '1') AS correct,
             count(*) FILTER (WHERE user_question_answer = '0') AS uncorrect
      FROM answer_detail GROUP BY questionid, dt, dn)
WHERE correct > 0 AND uncorrect > 0
