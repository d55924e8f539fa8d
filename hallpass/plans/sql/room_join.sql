-- Room and stage join requests: access outcome, role and signed join link.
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
m AS (SELECT DISTINCT userid, projectid FROM participates),
a AS (SELECT DISTINCT userid FROM admins),
pr AS (SELECT DISTINCT projectid FROM projects),
r AS (SELECT seq, route, status, live_userid AS userid, CASE WHEN json_valid(body) THEN body END AS b FROM audit
      WHERE route IN ('/api/video/join', '/api/video/join-stage')),
k AS (SELECT r.*, coalesce(json_type(b, '$.meeting_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) AND coalesce(json_type(b) = 'OBJECT', false) AS numeric,
             CASE WHEN coalesce(json_type(b, '$.meeting_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) AND CAST(json_extract(b, '$.meeting_id') AS DOUBLE) = floor(CAST(json_extract(b, '$.meeting_id') AS DOUBLE))
                  THEN CAST(CAST(json_extract(b, '$.meeting_id') AS DOUBLE) AS BIGINT) END AS room FROM r),
s AS (SELECT k.seq, k.userid, k.route,
             CASE WHEN k.status <> 200 THEN CAST(k.status AS VARCHAR)
                  WHEN k.route = '/api/video/join-stage' THEN 'ok'
                  WHEN NOT coalesce(k.numeric, false) THEN 'invalid'
                  WHEN pr.projectid IS NULL THEN 'unknown_room' ELSE 'ok' END AS status,
             CASE WHEN k.route = '/api/video/join' THEN k.room END AS projectid
      FROM k LEFT JOIN pr ON pr.projectid = k.room),
j AS (SELECT s.*, CASE WHEN a.userid IS NOT NULL OR (s.projectid IS NOT NULL AND m.userid IS NOT NULL) THEN 'moderator' ELSE 'viewer' END AS role
      FROM s LEFT JOIN m ON m.userid = s.userid AND m.projectid = s.projectid LEFT JOIN a ON a.userid = s.userid)
SELECT j.seq, j.userid, j.status,
       CASE WHEN j.status = 'ok' THEN j.projectid END AS projectid,
       CASE WHEN j.status = 'ok' THEN j.role END AS role,
       CASE WHEN j.status = 'ok' THEN 'https://video.example.org/api/' || 'join' || '?' || 'meetingID=' || replace(replace(replace(url_encode(CASE WHEN j.projectid IS NULL THEN 'stage' ELSE '0' || CAST(j.projectid AS VARCHAR) END), '%20', '+'), '~', '%7E'), '%2A', '*') || '&fullName=' || replace(replace(replace(url_encode(coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '')), '%20', '+'), '~', '%7E'), '%2A', '*') || '&userID=' || replace(replace(replace(url_encode(CAST(j.userid AS VARCHAR)), '%20', '+'), '~', '%7E'), '%2A', '*') || '&role=' || replace(replace(replace(url_encode(j.role), '%20', '+'), '~', '%7E'), '%2A', '*') || '&password=' || replace(replace(replace(url_encode(CASE WHEN j.role = 'moderator' THEN 'modpw' ELSE 'attpw' END), '%20', '+'), '~', '%7E'), '%2A', '*') || '&checksum=' || sha1('join' || 'meetingID=' || replace(replace(replace(url_encode(CASE WHEN j.projectid IS NULL THEN 'stage' ELSE '0' || CAST(j.projectid AS VARCHAR) END), '%20', '+'), '~', '%7E'), '%2A', '*') || '&fullName=' || replace(replace(replace(url_encode(coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '')), '%20', '+'), '~', '%7E'), '%2A', '*') || '&userID=' || replace(replace(replace(url_encode(CAST(j.userid AS VARCHAR)), '%20', '+'), '~', '%7E'), '%2A', '*') || '&role=' || replace(replace(replace(url_encode(j.role), '%20', '+'), '~', '%7E'), '%2A', '*') || '&password=' || replace(replace(replace(url_encode(CASE WHEN j.role = 'moderator' THEN 'modpw' ELSE 'attpw' END), '%20', '+'), '~', '%7E'), '%2A', '*') || 'k3y') END AS url
FROM j LEFT JOIN users u ON u.userid = j.userid
