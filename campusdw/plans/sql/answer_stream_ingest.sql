-- needs: typed_answers
-- The streamed answer table holds exactly the cleaned answer rows.
SELECT * FROM typed_answers
