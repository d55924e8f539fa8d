-- Weighted bag union of daily online attendees and walk-in groups.
WITH mh AS (SELECT DISTINCT meethistoryid, userid, jointime FROM meethistory),
sg AS (SELECT userid, department, grad_date, count(*) AS c FROM student_researchers GROUP BY ALL),
cr AS (SELECT userid, count(*) AS c FROM company_representatives GROUP BY userid),
ad AS (SELECT userid, count(*) AS c FROM advisors GROUP BY userid),
oa AS (
  SELECT mh.meethistoryid, mh.userid, mh.jointime, u.user_role, u.gender, sg.department, sg.grad_date,
         CAST(coalesce(sg.c, 1) * greatest(coalesce(cr.c, 0), 1) * greatest(coalesce(ad.c, 0), 1) AS BIGINT) AS n
  FROM mh JOIN users u ON u.userid = mh.userid
  LEFT JOIN sg ON sg.userid = mh.userid
  LEFT JOIN cr ON cr.userid = mh.userid
  LEFT JOIN ad ON ad.userid = mh.userid),
ranked AS (
  SELECT CAST(jointime AS DATE) AS day, *,
         row_number() OVER (PARTITION BY CAST(jointime AS DATE), userid
                            ORDER BY jointime, meethistoryid, department NULLS LAST, grad_date NULLS LAST) AS rn
  FROM oa),
daily AS (SELECT day, userid, meethistoryid, jointime, user_role, gender, department, grad_date, n
  FROM ranked WHERE rn = 1),
walk_in AS (SELECT user_role, major, department, gender, grad_date, live_date, count(*) AS n
  FROM inperson_users GROUP BY ALL)
SELECT 'online' AS channel, day, userid, user_role, gender, department, CAST(NULL AS VARCHAR) AS major, grad_date, n FROM daily
UNION ALL
SELECT 'in_person', live_date, CAST(NULL AS BIGINT), user_role, gender, department, major, grad_date, n FROM walk_in
