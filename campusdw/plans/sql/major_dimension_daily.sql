-- needs: day_dimensions
-- The major dimension of the newest answer day.
SELECT * FROM dim_major
