-- needs: typed_questions
SELECT * FROM typed_questions
