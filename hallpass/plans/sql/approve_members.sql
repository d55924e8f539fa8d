-- Outcome of every member-approval request.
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
r AS (SELECT seq, status, CASE WHEN json_valid(body) THEN body END AS b FROM audit WHERE route = '/api/conf/validateResearchMember'),
k AS (SELECT seq, status, CASE WHEN NOT coalesce(json_type(b) = 'OBJECT', false) THEN 'body' ELSE coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.userid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.userid') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.userid'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'userid' WHEN NOT coalesce((coalesce(json_type(b, '$.user_role') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.user_role')) + length(regexp_replace(json_extract_string(b, '$.user_role'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30), false) THEN 'user_role' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['userid', 'user_role'], k))) > 0 THEN 'unknown_key' END) END AS reason,
             CASE WHEN (coalesce(json_type(b, '$.userid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.userid') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.userid'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))) THEN CASE WHEN coalesce(json_type(b, '$.userid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) THEN CAST(json_extract(b, '$.userid') AS DOUBLE)
                                                 ELSE TRY_CAST(trim(json_extract_string(b, '$.userid')) AS DOUBLE) END END AS raw,
             CASE WHEN coalesce(json_type(b, '$.user_role') = 'VARCHAR', false) THEN json_extract_string(b, '$.user_role') END AS user_role FROM r),
k2 AS (SELECT *, CASE WHEN raw = floor(raw) THEN CAST(raw AS BIGINT) END AS userid FROM k)
SELECT seq, userid, user_role,
       CASE WHEN status <> 200 THEN CAST(status AS VARCHAR) WHEN reason IS NOT NULL THEN 'invalid'
            WHEN coalesce(user_role NOT IN ('Student Researcher', 'Advisor'), true) THEN 'bad_role'
            WHEN user_role = 'Student Researcher' AND userid NOT IN (SELECT userid FROM student_researchers) THEN 'not_found'
            WHEN user_role = 'Advisor' AND userid NOT IN (SELECT userid FROM advisors) THEN 'not_found'
            WHEN userid IS NULL THEN 'not_found'
            ELSE 'ok' END AS status
FROM k2
