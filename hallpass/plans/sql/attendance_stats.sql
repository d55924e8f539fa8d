-- Per-day attendance counters (report time 2026-04-15 12:00, so graduation year 2026).
WITH u AS (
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
),
ug AS (SELECT *, CASE WHEN regexp_full_match(grad_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(substr(grad_date, 1, 4) AS INT)
          WHEN regexp_full_match(grad_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN 2000 + CAST(substr(grad_date, 7, 2) AS INT)
          WHEN regexp_full_match(grad_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(substr(grad_date, 7, 4) AS INT)
          WHEN regexp_full_match(grad_date, '[0-9]{4}') THEN CAST(grad_date AS INT) END AS grad_year FROM u)
SELECT day,
       CAST(sum(n) AS BIGINT) AS maxParticipants,
       CAST(sum(CASE WHEN user_role = 'Student Researcher' THEN n ELSE 0 END) AS BIGINT) AS researchStudParticipants,
       CAST(sum(CASE WHEN user_role = 'Advisor' THEN n ELSE 0 END) AS BIGINT) AS professorParticipants,
       CAST(sum(CASE WHEN user_role = 'Company Representative' THEN n ELSE 0 END) AS BIGINT) AS companyRepParticipants,
       CAST(sum(CASE WHEN user_role IN ('Student Researcher', 'Advisor', 'Company Representative') THEN 0 ELSE n END) AS BIGINT) AS generalParticipants,
       CAST(sum(CASE WHEN gender = 'male' THEN n ELSE 0 END) AS BIGINT) AS totalMen,
       CAST(sum(CASE WHEN gender = 'female' THEN n ELSE 0 END) AS BIGINT) AS totalWomen,
       CAST(sum(CASE WHEN gender = 'other' THEN n ELSE 0 END) AS BIGINT) AS totalNotDisclosed,
       CAST(sum(CASE WHEN user_role = 'Student Researcher' THEN (CASE WHEN department = 'Computer Engineering' THEN n ELSE 0 END) + (CASE WHEN major = 'Computer Engineering' THEN n ELSE 0 END) ELSE 0 END) AS BIGINT) AS resStudICOM,
       CAST(sum(CASE WHEN user_role = 'Student Researcher' THEN (CASE WHEN department = 'Electrical Engineering' THEN n ELSE 0 END) + (CASE WHEN major = 'Electrical Engineering' THEN n ELSE 0 END) ELSE 0 END) AS BIGINT) AS resStudINEL,
       CAST(sum(CASE WHEN user_role = 'Student Researcher' THEN (CASE WHEN department = 'Software Engineering' THEN n ELSE 0 END) + (CASE WHEN major = 'Software Engineering' THEN n ELSE 0 END) ELSE 0 END) AS BIGINT) AS resStudINSO,
       CAST(sum(CASE WHEN user_role = 'Student Researcher' THEN (CASE WHEN department = 'Mechanical Engineering' THEN n ELSE 0 END) + (CASE WHEN major = 'Mechanical Engineering' THEN n ELSE 0 END) ELSE 0 END) AS BIGINT) AS resStudINME,
       CAST(sum(CASE WHEN user_role = 'Student Researcher' THEN (CASE WHEN department = 'Computer Science' THEN n ELSE 0 END) + (CASE WHEN major = 'Computer Science' THEN n ELSE 0 END) ELSE 0 END) AS BIGINT) AS resStudCIIC,
       CAST(sum(CASE WHEN user_role = 'Student Researcher' THEN (CASE WHEN department = 'Other' THEN n ELSE 0 END) + (CASE WHEN major = 'Other' THEN n ELSE 0 END) ELSE 0 END) AS BIGINT) AS resStudOther,
       CAST(sum(CASE WHEN user_role = 'Student Researcher' AND gender = 'male' THEN n ELSE 0 END) AS BIGINT) AS totalResStudMen,
       CAST(sum(CASE WHEN user_role = 'Student Researcher' AND gender = 'female' THEN n ELSE 0 END) AS BIGINT) AS totalResStudWomen,
       CAST(sum(CASE WHEN user_role = 'Student Researcher' AND gender = 'other' THEN n ELSE 0 END) AS BIGINT) AS totalResStudNotDisclosed,
       CAST(sum(CASE WHEN user_role = 'Student Researcher' AND grad_year = 2026 THEN n ELSE 0 END) AS BIGINT) AS resStudGRAD
FROM ug GROUP BY day
