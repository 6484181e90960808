-- needs: answer_detail
SELECT chapterid, chaptername, dn, correct, uncorrect,
       CASE WHEN correct + uncorrect > 0 THEN
         CAST(CAST((200 * correct + (correct + uncorrect)) // (2 * (correct + uncorrect)) AS DECIMAL(18,0)) * 0.01
              AS DECIMAL(4,2)) END AS rate, dt
FROM (SELECT chapterid, chaptername, dt, dn, count(*) FILTER (WHERE user_question_answer = '1') AS correct,
             count(*) FILTER (WHERE user_question_answer = '0') AS uncorrect
      FROM answer_detail GROUP BY chapterid, chaptername, dt, dn)
