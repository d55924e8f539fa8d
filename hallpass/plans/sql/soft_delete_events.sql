-- Schedule after authorized deletes mark their slots deleted.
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
d AS (SELECT seq, CASE WHEN json_valid(body) THEN body END AS b FROM audit
      WHERE method = 'DELETE' AND route = '/api/conf/schedule/events/:eventID' AND status = 200),
ids AS (SELECT DISTINCT CAST(CASE WHEN coalesce(json_type(b, '$.eventID') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) THEN CAST(json_extract(b, '$.eventID') AS DOUBLE)
                                  ELSE TRY_CAST(trim(json_extract_string(b, '$.eventID')) AS DOUBLE) END AS BIGINT) AS meetid
        FROM d WHERE coalesce(json_type(b) = 'OBJECT', false) AND (coalesce(json_type(b, '$.eventID') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.eventID') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.eventID'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))))
SELECT s.meetid, s.adminid, s.projectid, s.starttime, s.duration, s.title, s.e_date,
       CASE WHEN ids.meetid IS NOT NULL THEN true ELSE s.isdeleted END AS isdeleted
FROM schedule s LEFT JOIN ids ON ids.meetid = s.meetid
