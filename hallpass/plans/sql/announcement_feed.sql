-- All posted announcements, newest id first.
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
ad AS (SELECT userid, min(adminid) AS adminid FROM admins GROUP BY userid),
pr AS (SELECT a.seq, a.status, ad.adminid, CASE WHEN json_valid(a.body) THEN a.body END AS b FROM audit a
       LEFT JOIN ad ON ad.userid = a.live_userid WHERE a.method = 'POST' AND a.route = '/api/conf/announcement'),
posted AS (SELECT seq, row_number() OVER (ORDER BY seq) AS announcementid, adminid, json_extract_string(b, '$.message') AS a_content, CAST(coalesce(try_strptime(replace(substr(json_extract_string(b, '$.date'), 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S'), try_strptime(substr(replace(substr(json_extract_string(b, '$.date'), 1, 19), 'T', ' '), 1, 16), '%Y-%m-%d %H:%M'), try_strptime(substr(json_extract_string(b, '$.date'), 1, 10), '%Y-%m-%d'), try_strptime(json_extract_string(b, '$.date'), '%m-%d-%y'), try_strptime(json_extract_string(b, '$.date'), '%m/%d/%Y')) AS TIMESTAMP) AS a_date
           FROM pr WHERE status = 200 AND CASE WHEN NOT coalesce(json_type(b) = 'OBJECT', false) THEN 'body' ELSE coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.message') = 'VARCHAR', false) AND length(json_extract_string(b, '$.message')) > 0), false) THEN 'message' WHEN NOT coalesce((coalesce(json_type(b, '$.date') = 'VARCHAR', false) AND coalesce(((regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%m-%d-%y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(json_extract_string(b, '$.date'), '%m/%d/%Y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') AND try_strptime(replace(substr(json_extract_string(b, '$.date'), 1, 16), 'T', ' '), '%Y-%m-%d %H:%M') IS NOT NULL)), false)), false) THEN 'date' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['message', 'date'], k))) > 0 THEN 'unknown_key' END) END IS NULL)
SELECT announcementid, adminid, a_content, a_date, row_number() OVER (ORDER BY announcementid DESC) AS pos FROM posted
