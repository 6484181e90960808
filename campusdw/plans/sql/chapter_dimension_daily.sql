-- needs: day_dimensions
-- The chapter dimension of the newest answer day.
SELECT * FROM dim_chapter
