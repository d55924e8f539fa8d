-- Walk-in table after appending every check-in request as typed.
WITH r AS (SELECT DISTINCT seq, ts, CASE WHEN json_valid(body) THEN body END AS b FROM requests
           WHERE method = 'POST' AND route = '/api/conf/live-attendance'),
o AS (SELECT * FROM r WHERE coalesce(json_type(b) = 'OBJECT', false)),
top AS (SELECT coalesce(max(uid), 0) AS m FROM inperson_users)
SELECT * FROM inperson_users
UNION ALL
SELECT top.m + row_number() OVER (ORDER BY seq) AS uid, CASE WHEN json_type(b, '$.first_name') = 'VARCHAR' THEN json_extract_string(b, '$.first_name') END AS first_name, CASE WHEN json_type(b, '$.last_name') = 'VARCHAR' THEN json_extract_string(b, '$.last_name') END AS last_name, CASE WHEN json_type(b, '$.email') = 'VARCHAR' THEN json_extract_string(b, '$.email') END AS email, CASE WHEN json_type(b, '$.gender') = 'VARCHAR' THEN json_extract_string(b, '$.gender') END AS gender, CASE WHEN json_type(b, '$.user_role') = 'VARCHAR' THEN json_extract_string(b, '$.user_role') END AS user_role, CASE WHEN json_type(b, '$.major') = 'VARCHAR' THEN json_extract_string(b, '$.major') END AS major, CASE WHEN json_type(b, '$.grad_date') = 'VARCHAR' THEN json_extract_string(b, '$.grad_date') END AS grad_date, CASE WHEN json_type(b, '$.department') = 'VARCHAR' THEN json_extract_string(b, '$.department') END AS department, CASE WHEN json_type(b, '$.company_name') = 'VARCHAR' THEN json_extract_string(b, '$.company_name') END AS company_name, CAST(ts AS DATE) AS live_date FROM o, top
