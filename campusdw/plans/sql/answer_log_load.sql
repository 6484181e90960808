-- needs: typed_answers
SELECT * FROM typed_answers
