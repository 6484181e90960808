SELECT sitecourseid, siteid, courseid, sitecoursename, coursechapter, sequence, status, creator, createtime,
       helpparperstatus AS helppaperstatus, servertype, boardid, showstatus, dt, dn
FROM site_courses
