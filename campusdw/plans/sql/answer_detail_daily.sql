-- needs: answer_detail
SELECT * FROM answer_detail
