-- needs: day_dimensions
-- The question dimension of the newest answer day.
SELECT * FROM dim_question
