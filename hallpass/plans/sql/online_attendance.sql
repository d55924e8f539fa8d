-- One row per distinct join of a known user and per student group, with the fan-out weight.
WITH mh AS (SELECT DISTINCT meethistoryid, userid, jointime FROM meethistory),
sg AS (SELECT userid, department, grad_date, count(*) AS c FROM student_researchers GROUP BY ALL),
cr AS (SELECT userid, count(*) AS c FROM company_representatives GROUP BY userid),
ad AS (SELECT userid, count(*) AS c FROM advisors GROUP BY userid)
SELECT mh.meethistoryid, mh.userid, mh.jointime, u.user_role, u.gender, sg.department, sg.grad_date,
       CAST(coalesce(sg.c, 1) * greatest(coalesce(cr.c, 0), 1) * greatest(coalesce(ad.c, 0), 1) AS BIGINT) AS n
FROM mh JOIN users u ON u.userid = mh.userid
LEFT JOIN sg ON sg.userid = mh.userid
LEFT JOIN cr ON cr.userid = mh.userid
LEFT JOIN ad ON ad.userid = mh.userid
