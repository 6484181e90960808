-- needs: day_dimensions
-- Key, looked-up name and rows of each dimension of the newest answer day.
SELECT 'chapter' AS dimension, chapterid AS id, min(chapterlistname) AS label, count(*) AS num, dt, dn FROM dim_chapter GROUP BY chapterid, dt, dn
UNION ALL
SELECT 'course' AS dimension, sitecourseid AS id, min(coursename) AS label, count(*) AS num, dt, dn FROM dim_course GROUP BY sitecourseid, dt, dn
UNION ALL
SELECT 'major' AS dimension, majorid AS id, min(businessname) AS label, count(*) AS num, dt, dn FROM dim_major GROUP BY majorid, dt, dn
UNION ALL
SELECT 'paper' AS dimension, paperviewid AS id, min(papername) AS label, count(*) AS num, dt, dn FROM dim_paper GROUP BY paperviewid, dt, dn
UNION ALL
SELECT 'question' AS dimension, questionid AS id, min(viewtypename) AS label, count(*) AS num, dt, dn FROM dim_question GROUP BY questionid, dt, dn
