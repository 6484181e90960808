-- needs: day_dimensions
-- The course dimension of the newest answer day.
SELECT * FROM dim_course
