-- needs: day_dimensions
-- The answer detail of the newest answer day with every dimension's columns.
SELECT a.userid, co.courseid, a.questionid, a.useranswer, a.istrue, a.lasttime, a.opertype, pa.paperid, a.spendtime,
       a.chapterid, ch.chaptername, ch.chapternum, ch.chapterallnum, ch.outchapterid, ch.chapterlistname, po.pointid,
       po.questype, po.pointyear, po.chapter, po.pointname, po.excisenum, po.pointdescribe, po.pointlevel, po.typelist,
       po.point_score, po.thought, po.remid, po.pointnamelist, po.typelistids, po.pointlist, a.sitecourseid, co.siteid,
       co.sitecoursename, co.coursechapter, co.sequence AS course_sequence, co.status AS course_status,
       co.sitecourse_creator AS course_creator, co.sitecourse_createtime AS course_createtime, co.servertype,
       co.helppaperstatus, co.boardid, co.showstatus, a.majorid, co.coursename, co.isadvc, ch.chapterlistid,
       po.pointlistid, co.courseeduid, co.edusubjectid, ma.businessid, ma.majorname, ma.shortname,
       ma.status AS major_status, ma.sequence AS major_sequence, ma.major_creator, ma.major_createtime,
       ma.businessname, ma.sitename, ma.domain, ma.multicastserver, ma.templateserver, ma.multicastgateway,
       ma.multicastport, a.paperviewid, pa.paperviewname, pa.paperparam, pa.openstatus, pa.explainurl, pa.iscontest,
       pa.contesttime, pa.conteststarttime, pa.contestendtime, pa.contesttimelimit, pa.dayiid,
       pa.status AS paper_status, pa.paper_view_creator, pa.paper_view_createtime, pa.paperviewcatid,
       pa.modifystatus, pa.description, pa.paperuse, pa.testreport, pa.centerid, pa.sequence AS paper_sequence,
       pa.centername, pa.centeryear, pa.centertype, pa.provideuser, pa.centerviewtype, pa.stage AS paper_stage,
       pa.papercatid, pa.paperyear, pa.suitnum, pa.papername, pa.totalscore, qu.parentid AS question_parentid,
       qu.questypeid, qu.quesviewtype, qu.content AS question_content, qu.answer AS question_answer,
       qu.analysis AS question_analysis, qu.limitminute AS question_limitminute, a.score, qu.splitscore, qu.lecture,
       qu.creator AS question_creator, qu.createtime AS question_createtime,
       qu.modifystatus AS question_modifystatus, qu.attanswer AS question_attanswer,
       qu.questag AS question_questag, qu.vanalysisaddr AS question_vanalysisaddr,
       qu.difficulty AS question_difficulty, qu.quesskill, qu.vdeoaddr, qu.description AS question_description,
       qu.splitscoretype AS question_splitscoretype, a.user_question_answer, a.dt, a.dn
FROM day_answers a
JOIN dim_question qu ON a.questionid = qu.questionid AND a.dn = qu.dn AND a.dt = qu.dt
JOIN dim_major ma ON a.majorid = ma.majorid AND a.dn = ma.dn AND a.dt = ma.dt
JOIN dim_paper pa ON a.paperviewid = pa.paperviewid AND a.dn = pa.dn AND a.dt = pa.dt
JOIN dim_course co ON a.sitecourseid = co.sitecourseid AND a.dn = co.dn AND a.dt = co.dt
JOIN (SELECT DISTINCT chapterid, chapterlistid, chaptername, chapternum, chapterallnum, outchapterid, chapterlistname, dt, dn
      FROM dim_chapter) ch ON a.chapterid = ch.chapterid AND a.dn = ch.dn AND a.dt = ch.dt
LEFT JOIN dim_chapter po ON a.chapterid = po.chapterid AND a.questionid = po.questionid AND a.dn = po.dn AND a.dt = po.dt
