-- Access status of every distinct request from the session's login history.
WITH r AS (SELECT DISTINCT * FROM requests),
a AS (SELECT DISTINCT userid FROM admins),
e AS (SELECT r.*,
             CASE WHEN r.route IN ('/api/auth/login', '/api/auth/register') AND r.userid IS NOT NULL THEN 'in'
                  WHEN r.route = '/api/auth/logout' THEN 'out' END AS ev,
             (r.route = '/api/auth/login' AND a.userid IS NOT NULL) AS adm
      FROM r LEFT JOIN a ON a.userid = r.userid),
s AS (SELECT *, last_value(CASE WHEN ev IS NOT NULL THEN seq END IGNORE NULLS)
                  OVER (PARTITION BY sid ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eseq
      FROM e WHERE sid IS NOT NULL),
st AS (SELECT s.seq, s.sid, s.ts, s.method, s.route, x.ev AS k, x.ts AS ets, x.userid AS eu, x.adm AS ea
       FROM s LEFT JOIN e x ON x.seq = s.eseq),
lv AS (SELECT seq, sid, method, route, coalesce(k = 'in' AND ts < ets + INTERVAL 12 HOUR, false) AS live, eu, ea FROM st
       UNION ALL
       SELECT seq, sid, method, route, false, NULL, false FROM r WHERE sid IS NULL)
SELECT seq, sid, CASE WHEN live THEN eu END AS userid,
       CAST(CASE WHEN route IN ('/api/auth/register', '/api/auth/login', '/api/auth/logout', '/api/auth/verify/:userID/:euuid', '/api/auth/forgot-pass', '/api/conf/validate-member', '/api/conf/schedule/projects', '/api/conf/sponsors', '/api/conf/live-attendance') THEN 200
                 WHEN NOT live THEN 401
                 WHEN ((method = 'POST' AND route = '/api/conf/announcement') OR (method = 'DELETE' AND route = '/api/conf/announcement/:announcementID') OR route = '/api/conf/validateResearchMember' OR (method = 'POST' AND route = '/api/conf/schedule/events') OR (method = 'PUT' AND route = '/api/conf/schedule/events/:eventID') OR (method = 'DELETE' AND route = '/api/conf/schedule/events/:eventID') OR route = '/api/conf/schedule/events/bulk/:time' OR route = '/api/conf/sessions' OR route = '/api/video/end') AND NOT coalesce(ea, false) THEN 403
                 ELSE 200 END AS INTEGER) AS status
FROM lv
