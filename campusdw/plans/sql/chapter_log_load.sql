SELECT * FROM chapters
