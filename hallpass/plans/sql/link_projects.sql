-- Team memberships after adding the projects new students and advisors listed.
WITH r AS (SELECT DISTINCT seq, body AS b FROM requests WHERE route = '/api/auth/register'),
v AS (SELECT seq, CASE WHEN json_valid(b) THEN b END AS b FROM r),
o AS (SELECT seq, b, coalesce(json_type(b) = 'OBJECT', false) AS is_obj FROM v),
f AS (SELECT seq, b, is_obj, CASE WHEN is_obj THEN CASE WHEN coalesce(json_type(b, '$.user_role') = 'VARCHAR', false) THEN json_extract_string(b, '$.user_role') END END AS role FROM o),
x AS (SELECT seq, CASE WHEN NOT is_obj THEN 'body'
                      ELSE coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.email') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.email'), '[^@\s]+@([^@\s.]+\.)+(com|net|org|edu)')), false) THEN 'email' WHEN NOT coalesce((coalesce(json_type(b, '$.password') = 'VARCHAR', false) AND length(json_extract_string(b, '$.password')) > 0), false) THEN 'password' WHEN NOT coalesce((coalesce(json_type(b, '$.first_name') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.first_name')) + length(regexp_replace(json_extract_string(b, '$.first_name'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30), false) THEN 'first_name' WHEN NOT coalesce((coalesce(json_type(b, '$.last_name') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.last_name')) + length(regexp_replace(json_extract_string(b, '$.last_name'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30), false) THEN 'last_name' WHEN NOT coalesce(((coalesce(json_type(b, '$.gender') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.gender')) + length(regexp_replace(json_extract_string(b, '$.gender'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30) AND regexp_full_match(json_extract_string(b, '$.gender'), '[A-Za-z0-9]+')), false) THEN 'gender' WHEN NOT coalesce((coalesce(json_type(b, '$.user_role') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.user_role')) + length(regexp_replace(json_extract_string(b, '$.user_role'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30), false) THEN 'user_role' WHEN NOT coalesce((coalesce(role NOT IN ('Student Researcher', 'Advisor'), true) OR (coalesce(json_type(b, '$.projectids') = 'ARRAY', false) AND json_array_length(b, '$.projectids') > 0 AND list_bool_and(list_transform(json_extract(b, '$.projectids[*]'), lambda e: coalesce(json_type(e) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(e) = 'VARCHAR', false) AND regexp_full_match(json_extract_string(e, '$'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))))), false) THEN 'projectids' WHEN NOT coalesce((coalesce(role <> 'Student Researcher', true) OR (coalesce(json_type(b, '$.department') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.department')) + length(regexp_replace(json_extract_string(b, '$.department'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30)), false) THEN 'department' WHEN NOT coalesce((coalesce(role <> 'Student Researcher', true) OR (coalesce(json_type(b, '$.grad_date') = 'VARCHAR', false) AND coalesce(((regexp_full_match(json_extract_string(b, '$.grad_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.grad_date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.grad_date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.grad_date'), '%m-%d-%y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.grad_date'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(json_extract_string(b, '$.grad_date'), '%m/%d/%Y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.grad_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') AND try_strptime(replace(substr(json_extract_string(b, '$.grad_date'), 1, 16), 'T', ' '), '%Y-%m-%d %H:%M') IS NOT NULL)), false))), false) THEN 'grad_date' WHEN NOT coalesce((coalesce(role <> 'Student Researcher', true) OR (coalesce(json_type(b, '$.ispm') = 'BOOLEAN', false) OR (coalesce(json_type(b, '$.ispm') = 'VARCHAR', false) AND json_extract_string(b, '$.ispm') IN ('true', 'false')))), false) THEN 'ispm' WHEN NOT coalesce((coalesce(role <> 'Company Representative', true) OR (coalesce(json_type(b, '$.company_name') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.company_name')) + length(regexp_replace(json_extract_string(b, '$.company_name'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30)), false) THEN 'company_name' END, CASE WHEN CASE WHEN role = 'Student Researcher' THEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['email', 'password', 'first_name', 'last_name', 'gender', 'user_role', 'projectids', 'department', 'grad_date', 'ispm'], k))) > 0 WHEN role = 'Advisor' THEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['email', 'password', 'first_name', 'last_name', 'gender', 'user_role', 'projectids'], k))) > 0 WHEN role = 'Company Representative' THEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['email', 'password', 'first_name', 'last_name', 'gender', 'user_role', 'company_name'], k))) > 0 ELSE len(list_filter(json_keys(b), lambda k: NOT list_contains(['email', 'password', 'first_name', 'last_name', 'gender', 'user_role'], k))) > 0 END THEN 'unknown_key' END) END AS reason
      FROM f),
cand AS (SELECT x.seq, r.b FROM x JOIN r ON r.seq = x.seq WHERE x.reason IS NULL),
c2 AS (SELECT seq, b, json_extract_string(b, '$.email') AS email FROM cand),
free AS (SELECT * FROM c2 WHERE email NOT IN (SELECT email FROM users WHERE email IS NOT NULL)),
taken AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY seq) AS rn FROM free) WHERE rn = 1),
top AS (SELECT coalesce(max(userid), 0) AS m FROM users),
added AS (SELECT top.m + row_number() OVER (ORDER BY seq) AS userid, seq, b, email,
                 json_extract_string(b, '$.first_name') AS first_name, json_extract_string(b, '$.last_name') AS last_name,
                 sha256(email || ':' || json_extract_string(b, '$.password')) AS password,
                 json_extract_string(b, '$.user_role') AS user_role,
                 lower(CASE WHEN json_extract_string(b, '$.gender') = 'Undisclosed' THEN 'other' ELSE json_extract_string(b, '$.gender') END) AS gender
          FROM taken, top),
l AS (SELECT userid, unnest(json_extract(b, '$.projectids[*]')) AS e FROM added
      WHERE user_role IN ('Student Researcher', 'Advisor')),
n AS (SELECT userid, CASE WHEN json_type(e) = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(e, '$')) AS DOUBLE)
                          ELSE CAST(e AS DOUBLE) END AS raw FROM l),
ok AS (SELECT DISTINCT userid, CAST(raw AS BIGINT) AS projectid FROM n
       WHERE raw = floor(raw) AND CAST(raw AS BIGINT) IN (SELECT projectid FROM projects))
SELECT userid, projectid FROM participates
UNION ALL
SELECT userid, projectid FROM ok WHERE (userid, projectid) NOT IN (SELECT (userid, projectid) FROM participates)
