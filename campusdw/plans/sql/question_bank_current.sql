-- needs: typed_questions
SELECT questionid, dn, dt AS last_seen, parentid, questypeid, content, answer, score, splitscore, status, modifystatus
FROM (SELECT *, row_number() OVER (PARTITION BY questionid, dn ORDER BY dt DESC,
        CAST(questionid AS VARCHAR) NULLS FIRST, CAST(parentid AS VARCHAR) NULLS FIRST,
        CAST(questypeid AS VARCHAR) NULLS FIRST, quesviewtype NULLS FIRST, content NULLS FIRST, answer NULLS FIRST,
        analysis NULLS FIRST, limitminute NULLS FIRST, CAST(score AS VARCHAR) NULLS FIRST,
        CAST(splitscore AS VARCHAR) NULLS FIRST, status NULLS FIRST, optnum NULLS FIRST, lecture NULLS FIRST,
        creator NULLS FIRST, createtime NULLS FIRST, modifystatus NULLS FIRST, attanswer NULLS FIRST,
        questag NULLS FIRST, vanalysisaddr NULLS FIRST, difficulty NULLS FIRST, quesskill NULLS FIRST,
        vdeoaddr NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS rn
      FROM typed_questions)
WHERE rn = 1
