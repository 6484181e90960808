-- needs: day_dimensions
-- The paper dimension of the newest answer day.
SELECT * FROM dim_paper
