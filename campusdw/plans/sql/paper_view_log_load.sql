SELECT paperviewid, paperid, paperviewname, paperparam, openstatus, explainurl, iscontest, contesttime,
       '-' AS conteststarttime, '-' AS contestendtime, contesttimelimit, dayiid, '-' AS status, creator, createtime,
       paperviewcatid, modifystatus, description, papertype, downurl, paperuse, paperdifficult, testreport,
       paperuseshow, dt, dn
FROM paper_views
