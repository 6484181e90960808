SELECT * FROM majors
