-- Per day and route: requests, access outcomes, invalid bodies and sessions.
WITH rq AS (SELECT DISTINCT * FROM requests),
adm AS (SELECT DISTINCT userid FROM admins),
ev AS (SELECT rq.*,
              CASE WHEN rq.route IN ('/api/auth/login', '/api/auth/register') AND rq.userid IS NOT NULL THEN 'in'
                   WHEN rq.route = '/api/auth/logout' THEN 'out' END AS ev,
              (rq.route = '/api/auth/login' AND adm.userid IS NOT NULL) AS adm_login
       FROM rq LEFT JOIN adm ON adm.userid = rq.userid),
st AS (SELECT *, last_value(CASE WHEN ev IS NOT NULL THEN seq END IGNORE NULLS)
                   OVER (PARTITION BY sid ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eseq
       FROM ev WHERE sid IS NOT NULL),
lv AS (SELECT st.seq, st.method, st.route, st.body, st.ts,
              coalesce(x.ev = 'in' AND st.ts < x.ts + INTERVAL 12 HOUR, false) AS live, x.userid AS eu, x.adm_login AS ea
       FROM st LEFT JOIN ev x ON x.seq = st.eseq
       UNION ALL SELECT seq, method, route, body, ts, false, NULL, false FROM rq WHERE sid IS NULL),
audit AS (SELECT seq, method, route, body, ts, CASE WHEN live THEN eu END AS live_userid,
                 CAST(CASE WHEN route IN ('/api/auth/register', '/api/auth/login', '/api/auth/logout', '/api/auth/verify/:userID/:euuid', '/api/auth/forgot-pass', '/api/conf/validate-member', '/api/conf/schedule/projects', '/api/conf/sponsors', '/api/conf/live-attendance') THEN 200 WHEN NOT live THEN 401
                           WHEN ((method = 'POST' AND route = '/api/conf/announcement') OR (method = 'DELETE' AND route = '/api/conf/announcement/:announcementID') OR route = '/api/conf/validateResearchMember' OR (method = 'POST' AND route = '/api/conf/schedule/events') OR (method = 'PUT' AND route = '/api/conf/schedule/events/:eventID') OR (method = 'DELETE' AND route = '/api/conf/schedule/events/:eventID') OR route = '/api/conf/schedule/events/bulk/:time' OR route = '/api/conf/sessions' OR route = '/api/video/end') AND NOT coalesce(ea, false) THEN 403 ELSE 200 END AS INTEGER) AS status
          FROM lv),
reg AS (WITH r AS (SELECT DISTINCT seq, body AS b FROM requests WHERE route = '/api/auth/register'),
v AS (SELECT seq, CASE WHEN json_valid(b) THEN b END AS b FROM r),
o AS (SELECT seq, b, coalesce(json_type(b) = 'OBJECT', false) AS is_obj FROM v),
f AS (SELECT seq, b, is_obj, CASE WHEN is_obj THEN CASE WHEN coalesce(json_type(b, '$.user_role') = 'VARCHAR', false) THEN json_extract_string(b, '$.user_role') END END AS role FROM o),
x AS (SELECT seq, CASE WHEN NOT is_obj THEN 'body'
                      ELSE coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.email') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.email'), '[^@\s]+@([^@\s.]+\.)+(com|net|org|edu)')), false) THEN 'email' WHEN NOT coalesce((coalesce(json_type(b, '$.password') = 'VARCHAR', false) AND length(json_extract_string(b, '$.password')) > 0), false) THEN 'password' WHEN NOT coalesce((coalesce(json_type(b, '$.first_name') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.first_name')) + length(regexp_replace(json_extract_string(b, '$.first_name'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30), false) THEN 'first_name' WHEN NOT coalesce((coalesce(json_type(b, '$.last_name') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.last_name')) + length(regexp_replace(json_extract_string(b, '$.last_name'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30), false) THEN 'last_name' WHEN NOT coalesce(((coalesce(json_type(b, '$.gender') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.gender')) + length(regexp_replace(json_extract_string(b, '$.gender'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30) AND regexp_full_match(json_extract_string(b, '$.gender'), '[A-Za-z0-9]+')), false) THEN 'gender' WHEN NOT coalesce((coalesce(json_type(b, '$.user_role') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.user_role')) + length(regexp_replace(json_extract_string(b, '$.user_role'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30), false) THEN 'user_role' WHEN NOT coalesce((coalesce(role NOT IN ('Student Researcher', 'Advisor'), true) OR (coalesce(json_type(b, '$.projectids') = 'ARRAY', false) AND json_array_length(b, '$.projectids') > 0 AND list_bool_and(list_transform(json_extract(b, '$.projectids[*]'), lambda e: coalesce(json_type(e) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(e) = 'VARCHAR', false) AND regexp_full_match(json_extract_string(e, '$'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))))), false) THEN 'projectids' WHEN NOT coalesce((coalesce(role <> 'Student Researcher', true) OR (coalesce(json_type(b, '$.department') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.department')) + length(regexp_replace(json_extract_string(b, '$.department'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30)), false) THEN 'department' WHEN NOT coalesce((coalesce(role <> 'Student Researcher', true) OR (coalesce(json_type(b, '$.grad_date') = 'VARCHAR', false) AND coalesce(((regexp_full_match(json_extract_string(b, '$.grad_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.grad_date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.grad_date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.grad_date'), '%m-%d-%y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.grad_date'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(json_extract_string(b, '$.grad_date'), '%m/%d/%Y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.grad_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') AND try_strptime(replace(substr(json_extract_string(b, '$.grad_date'), 1, 16), 'T', ' '), '%Y-%m-%d %H:%M') IS NOT NULL)), false))), false) THEN 'grad_date' WHEN NOT coalesce((coalesce(role <> 'Student Researcher', true) OR (coalesce(json_type(b, '$.ispm') = 'BOOLEAN', false) OR (coalesce(json_type(b, '$.ispm') = 'VARCHAR', false) AND json_extract_string(b, '$.ispm') IN ('true', 'false')))), false) THEN 'ispm' WHEN NOT coalesce((coalesce(role <> 'Company Representative', true) OR (coalesce(json_type(b, '$.company_name') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.company_name')) + length(regexp_replace(json_extract_string(b, '$.company_name'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30)), false) THEN 'company_name' END, CASE WHEN CASE WHEN role = 'Student Researcher' THEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['email', 'password', 'first_name', 'last_name', 'gender', 'user_role', 'projectids', 'department', 'grad_date', 'ispm'], k))) > 0 WHEN role = 'Advisor' THEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['email', 'password', 'first_name', 'last_name', 'gender', 'user_role', 'projectids'], k))) > 0 WHEN role = 'Company Representative' THEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['email', 'password', 'first_name', 'last_name', 'gender', 'user_role', 'company_name'], k))) > 0 ELSE len(list_filter(json_keys(b), lambda k: NOT list_contains(['email', 'password', 'first_name', 'last_name', 'gender', 'user_role'], k))) > 0 END THEN 'unknown_key' END) END AS reason
      FROM f)
SELECT seq, reason IS NULL AS valid, reason FROM x),
req AS (WITH r AS (SELECT DISTINCT seq, method, route, body AS b FROM requests WHERE (route = '/api/auth/login') OR (route = '/api/conf/announcement' AND method = 'POST') OR (route = '/api/auth/forgot-pass') OR (route = '/api/video/join') OR (route = '/api/video/end') OR (route = '/api/video/join-stage') OR (route = '/api/conf/qna/info') OR (route = '/api/conf/validate-member') OR (route = '/api/conf/validateResearchMember') OR (route = '/api/conf/schedule/projects') OR (route = '/api/conf/rooms/status') OR (route = '/api/conf/schedule/events' AND method = 'GET') OR (route = '/api/auth/verify/:userID/:euuid') OR (route = '/api/conf/announcement/:announcementID' AND method = 'DELETE') OR (route = '/api/conf/schedule/events/:eventID' AND method = 'GET') OR (route = '/api/conf/schedule/events/:eventID' AND method = 'DELETE')),
v AS (SELECT seq, method, route, CASE WHEN json_valid(b) THEN b END AS b FROM r),
o AS (SELECT *, coalesce(json_type(b) = 'OBJECT', false) AS is_obj FROM v),
x AS (SELECT seq, route, CASE WHEN NOT is_obj THEN 'body' WHEN (route = '/api/auth/login') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.email') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.email'), '[^@\s]+@([^@\s.]+\.)+(com|net|org|edu)')), false) THEN 'email' WHEN NOT coalesce((coalesce(json_type(b, '$.password') = 'VARCHAR', false) AND length(json_extract_string(b, '$.password')) > 0), false) THEN 'password' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['email', 'password'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/announcement' AND method = 'POST') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.message') = 'VARCHAR', false) AND length(json_extract_string(b, '$.message')) > 0), false) THEN 'message' WHEN NOT coalesce((coalesce(json_type(b, '$.date') = 'VARCHAR', false) AND coalesce(((regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%m-%d-%y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(json_extract_string(b, '$.date'), '%m/%d/%Y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') AND try_strptime(replace(substr(json_extract_string(b, '$.date'), 1, 16), 'T', ' '), '%Y-%m-%d %H:%M') IS NOT NULL)), false)), false) THEN 'date' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['message', 'date'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/auth/forgot-pass') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.user_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.user_id') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.user_id'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'user_id' WHEN NOT coalesce((coalesce(json_type(b, '$.euuid') = 'VARCHAR', false) AND length(json_extract_string(b, '$.euuid')) > 0), false) THEN 'euuid' WHEN NOT coalesce((json_type(b, '$.new_password') IS NULL OR (coalesce(json_type(b, '$.new_password') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.new_password'), '[a-zA-Z0-9!@#$%^&*()]{3,30}'))), false) THEN 'new_password' WHEN NOT coalesce((json_type(b, '$.email') IS NULL OR (coalesce(json_type(b, '$.email') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.email'), '[^@\s]+@([^@\s.]+\.)+(com|net|org|edu)'))), false) THEN 'email' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['user_id', 'euuid', 'new_password', 'email'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/video/join') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.meeting_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.meeting_id') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.meeting_id'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'meeting_id' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['meeting_id'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/video/end') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.meeting_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.meeting_id') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.meeting_id'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'meeting_id' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['meeting_id'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/video/join-stage') THEN CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains([], k))) > 0 THEN 'unknown_key' END WHEN (route = '/api/conf/qna/info') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.meeting_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.meeting_id') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.meeting_id'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'meeting_id' WHEN NOT coalesce((json_type(b, '$.bbb') IS NULL OR (coalesce(json_type(b, '$.bbb') = 'BOOLEAN', false) OR (coalesce(json_type(b, '$.bbb') = 'VARCHAR', false) AND json_extract_string(b, '$.bbb') IN ('true', 'false')))), false) THEN 'bbb' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['meeting_id', 'bbb'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/validate-member') THEN coalesce(CASE WHEN NOT coalesce(coalesce(json_type(b, '$.meeting_ids') = 'ARRAY', false), false) THEN 'meeting_ids' WHEN NOT coalesce((coalesce(json_type(b, '$.email') = 'VARCHAR', false) AND length(json_extract_string(b, '$.email')) > 0), false) THEN 'email' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['meeting_ids', 'email'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/validateResearchMember') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.userid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.userid') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.userid'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'userid' WHEN NOT coalesce((coalesce(json_type(b, '$.user_role') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.user_role')) + length(regexp_replace(json_extract_string(b, '$.user_role'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30), false) THEN 'user_role' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['userid', 'user_role'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/schedule/projects') THEN coalesce(CASE WHEN NOT coalesce((json_type(b, '$.session_id') IS NULL OR (coalesce(json_type(b, '$.session_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.session_id') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.session_id'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))), false) THEN 'session_id' WHEN NOT coalesce((json_type(b, '$.update') IS NULL OR (coalesce(json_type(b, '$.update') = 'BOOLEAN', false) OR (coalesce(json_type(b, '$.update') = 'VARCHAR', false) AND json_extract_string(b, '$.update') IN ('true', 'false')))), false) THEN 'update' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['session_id', 'update'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/rooms/status') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.date') = 'VARCHAR', false) AND coalesce(((regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%m-%d-%y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(json_extract_string(b, '$.date'), '%m/%d/%Y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') AND try_strptime(replace(substr(json_extract_string(b, '$.date'), 1, 16), 'T', ' '), '%Y-%m-%d %H:%M') IS NOT NULL)), false)), false) THEN 'date' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['date'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/schedule/events' AND method = 'GET') THEN coalesce(CASE WHEN NOT coalesce((json_type(b, '$.upcoming') IS NULL OR (coalesce(json_type(b, '$.upcoming') = 'BOOLEAN', false) OR (coalesce(json_type(b, '$.upcoming') = 'VARCHAR', false) AND json_extract_string(b, '$.upcoming') IN ('true', 'false')))), false) THEN 'upcoming' WHEN NOT coalesce((NOT (coalesce(json_type(b, '$.upcoming') = 'BOOLEAN' AND CAST(json_extract(b, '$.upcoming') AS BOOLEAN), false) OR coalesce(coalesce(json_type(b, '$.upcoming') = 'VARCHAR', false) AND json_extract_string(b, '$.upcoming') = 'true', false)) OR (coalesce(json_type(b, '$.time') = 'VARCHAR', false) AND length(json_extract_string(b, '$.time')) > 0)), false) THEN 'time' WHEN NOT coalesce((NOT (coalesce(json_type(b, '$.upcoming') = 'BOOLEAN' AND CAST(json_extract(b, '$.upcoming') AS BOOLEAN), false) OR coalesce(coalesce(json_type(b, '$.upcoming') = 'VARCHAR', false) AND json_extract_string(b, '$.upcoming') = 'true', false)) OR (coalesce(json_type(b, '$.date') = 'VARCHAR', false) AND coalesce(((regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%m-%d-%y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(json_extract_string(b, '$.date'), '%m/%d/%Y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') AND try_strptime(replace(substr(json_extract_string(b, '$.date'), 1, 16), 'T', ' '), '%Y-%m-%d %H:%M') IS NOT NULL)), false))), false) THEN 'date' WHEN NOT coalesce((json_type(b, '$.all') IS NULL OR (coalesce(json_type(b, '$.all') = 'BOOLEAN', false) OR (coalesce(json_type(b, '$.all') = 'VARCHAR', false) AND json_extract_string(b, '$.all') IN ('true', 'false')))), false) THEN 'all' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['upcoming', 'time', 'date', 'all'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/auth/verify/:userID/:euuid') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.userID') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.userID') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.userID'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'userID' WHEN NOT coalesce((coalesce(json_type(b, '$.euuid') = 'VARCHAR', false) AND length(json_extract_string(b, '$.euuid')) > 0), false) THEN 'euuid' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['userID', 'euuid'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/announcement/:announcementID' AND method = 'DELETE') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.announcement_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.announcement_id') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.announcement_id'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'announcement_id' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['announcement_id'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/schedule/events/:eventID' AND method = 'GET') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.eventID') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.eventID') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.eventID'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'eventID' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['eventID'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/schedule/events/:eventID' AND method = 'DELETE') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.eventID') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.eventID') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.eventID'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'eventID' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['eventID'], k))) > 0 THEN 'unknown_key' END) END AS reason FROM o)
SELECT seq, route, reason IS NULL AS valid, reason FROM x),
items AS (WITH cr AS (SELECT DISTINCT seq, body FROM requests WHERE method = 'POST' AND route = '/api/conf/schedule/events'),
crv AS (SELECT seq, CASE WHEN json_valid(body) THEN body END AS body FROM cr),
crok AS (SELECT seq, body FROM crv WHERE coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.eventList') = 'ARRAY', false)),
items AS (SELECT seq, CAST(generate_subscripts(json_extract(body, '$.eventList[*]'), 1) - 1 AS INTEGER) AS item,
                 unnest(json_extract(body, '$.eventList[*]')) AS b FROM crok),
create_items AS (SELECT seq, item, 'create' AS kind, b, coalesce(CASE WHEN NOT coalesce(coalesce(json_type(b, '$.adminid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'adminid' WHEN NOT coalesce((coalesce(json_type(b, '$.starttime') = 'VARCHAR', false) AND ((regexp_full_match(json_extract_string(b, '$.starttime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AND try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.starttime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M:%S') IS NOT NULL))), false) THEN 'starttime' WHEN NOT coalesce(coalesce(json_type(b, '$.duration') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'duration' WHEN NOT coalesce((coalesce(json_type(b, '$.title') = 'VARCHAR', false) AND length(json_extract_string(b, '$.title')) > 0), false) THEN 'title' WHEN NOT coalesce((coalesce(json_type(b, '$.e_date') = 'VARCHAR', false) AND ((regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.e_date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.e_date'), '%m-%d-%y') IS NOT NULL))), false) THEN 'e_date' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['adminid', 'starttime', 'duration', 'title', 'e_date', 'projectid'], k))) > 0 THEN 'unknown_key' END) AS reason FROM items),
create_bad AS (SELECT seq, CAST(NULL AS INTEGER) AS item, 'create' AS kind, NULL AS b, 'body' AS reason
               FROM crv WHERE NOT coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.eventList') = 'ARRAY', false)),
up AS (SELECT DISTINCT seq, body FROM requests WHERE method = 'PUT' AND route = '/api/conf/schedule/events/:eventID'),
upv AS (SELECT seq, CASE WHEN json_valid(body) THEN body END AS b FROM up),
update_items AS (SELECT seq, CASE WHEN coalesce(json_type(b) = 'OBJECT', false) THEN 0 END AS item, 'update' AS kind, b,
                        CASE WHEN NOT coalesce(json_type(b) = 'OBJECT', false) THEN 'body' ELSE coalesce(CASE WHEN NOT coalesce(coalesce(json_type(b, '$.adminid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'adminid' WHEN NOT coalesce((coalesce(json_type(b, '$.starttime') = 'VARCHAR', false) AND ((regexp_full_match(json_extract_string(b, '$.starttime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AND try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.starttime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M:%S') IS NOT NULL))), false) THEN 'starttime' WHEN NOT coalesce(coalesce(json_type(b, '$.duration') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'duration' WHEN NOT coalesce((coalesce(json_type(b, '$.title') = 'VARCHAR', false) AND length(json_extract_string(b, '$.title')) > 0), false) THEN 'title' WHEN NOT coalesce((coalesce(json_type(b, '$.e_date') = 'VARCHAR', false) AND ((regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.e_date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.e_date'), '%m-%d-%y') IS NOT NULL))), false) THEN 'e_date' WHEN NOT coalesce((coalesce(json_type(b, '$.eventID') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.eventID') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.eventID'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'eventID' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['adminid', 'starttime', 'duration', 'title', 'e_date', 'projectid', 'eventID'], k))) > 0 THEN 'unknown_key' END) END AS reason
                 FROM upv),
all_items AS (SELECT * FROM create_items UNION ALL SELECT * FROM create_bad UNION ALL SELECT * FROM update_items)
SELECT seq, item, kind, reason IS NULL AS valid, reason FROM all_items),
bulk AS (WITH e AS (SELECT DISTINCT seq, CASE WHEN json_valid(body) THEN body END AS b FROM requests
                    WHERE method = 'PUT' AND route = '/api/conf/schedule/events/bulk/:time')
SELECT seq, b, CASE WHEN NOT coalesce(json_type(b) = 'OBJECT', false) THEN 'body' ELSE coalesce(CASE WHEN NOT coalesce(coalesce(json_type(b, '$.adminid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'adminid' WHEN NOT coalesce((coalesce(json_type(b, '$.starttime') = 'VARCHAR', false) AND ((regexp_full_match(json_extract_string(b, '$.starttime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AND try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.starttime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M:%S') IS NOT NULL))), false) THEN 'starttime' WHEN NOT coalesce(coalesce(json_type(b, '$.duration') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'duration' WHEN NOT coalesce((coalesce(json_type(b, '$.title') = 'VARCHAR', false) AND length(json_extract_string(b, '$.title')) > 0), false) THEN 'title' WHEN NOT coalesce((coalesce(json_type(b, '$.e_date') = 'VARCHAR', false) AND ((regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.e_date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.e_date'), '%m-%d-%y') IS NOT NULL))), false) THEN 'e_date' WHEN NOT coalesce(coalesce(json_type(b, '$.meetid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'meetid' WHEN NOT coalesce(coalesce(json_type(b, '$.time') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'time' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['adminid', 'starttime', 'duration', 'title', 'e_date', 'projectid', 'meetid', 'time'], k))) > 0 THEN 'unknown_key' END) END AS reason FROM e),
changes AS (SELECT DISTINCT seq, 'event' AS reason FROM (SELECT seq, reason FROM items UNION ALL SELECT seq, reason FROM bulk) WHERE reason IS NOT NULL),
reasons AS (SELECT seq, reason FROM reg UNION ALL SELECT seq, reason FROM req UNION ALL SELECT seq, reason FROM changes),
aud AS (SELECT a.*, r.sid FROM audit a JOIN (SELECT DISTINCT seq, sid FROM requests) r ON r.seq = a.seq)
SELECT CAST(a.ts AS DATE) AS day, a.method, a.route, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE a.status = 200) AS BIGINT) AS allowed,
       CAST(count(*) FILTER (WHERE a.status = 401) AS BIGINT) AS unauthorized,
       CAST(count(*) FILTER (WHERE a.status = 403) AS BIGINT) AS forbidden,
       CAST(count(*) FILTER (WHERE x.reason IS NOT NULL) AS BIGINT) AS invalid_bodies,
       CAST(count(DISTINCT a.sid) AS BIGINT) AS sessions
FROM aud a LEFT JOIN reasons x ON x.seq = a.seq
GROUP BY ALL
