-- Schedule after the first valid bulk reschedule of each day: the first unfinished slot is
-- edited and the day's other unfinished slots move by the change of its end.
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
e AS (SELECT seq, CASE WHEN json_valid(body) THEN body END AS b FROM audit
      WHERE method = 'PUT' AND route = '/api/conf/schedule/events/bulk/:time' AND status = 200),
v AS (SELECT seq, b, CASE WHEN NOT coalesce(json_type(b) = 'OBJECT', false) THEN 'body' ELSE coalesce(CASE WHEN NOT coalesce(coalesce(json_type(b, '$.adminid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'adminid' WHEN NOT coalesce((coalesce(json_type(b, '$.starttime') = 'VARCHAR', false) AND ((regexp_full_match(json_extract_string(b, '$.starttime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AND try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.starttime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M:%S') IS NOT NULL))), false) THEN 'starttime' WHEN NOT coalesce(coalesce(json_type(b, '$.duration') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'duration' WHEN NOT coalesce((coalesce(json_type(b, '$.title') = 'VARCHAR', false) AND length(json_extract_string(b, '$.title')) > 0), false) THEN 'title' WHEN NOT coalesce((coalesce(json_type(b, '$.e_date') = 'VARCHAR', false) AND ((regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.e_date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.e_date'), '%m-%d-%y') IS NOT NULL))), false) THEN 'e_date' WHEN NOT coalesce(coalesce(json_type(b, '$.meetid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'meetid' WHEN NOT coalesce(coalesce(json_type(b, '$.time') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'time' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['adminid', 'starttime', 'duration', 'title', 'e_date', 'projectid', 'meetid', 'time'], k))) > 0 THEN 'unknown_key' END) END AS reason FROM e),
f AS (SELECT seq, CAST(CAST(json_extract(b, '$.meetid') AS DOUBLE) AS BIGINT) AS edit_meetid,
             make_timestamp(CAST(CAST(json_extract(b, '$.time') AS DOUBLE) AS BIGINT) * 1000) - INTERVAL 4 HOUR AS cutoff,
             CAST(trunc(CAST(json_extract(b, '$.adminid') AS DOUBLE)) AS BIGINT) AS adminid,
       CASE WHEN coalesce(json_type(b, '$.projectid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) AND CAST(json_extract(b, '$.projectid') AS DOUBLE) = floor(CAST(json_extract(b, '$.projectid') AS DOUBLE))
            THEN CAST(CAST(json_extract(b, '$.projectid') AS DOUBLE) AS BIGINT) END AS projectid,
       coalesce(try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M:%S'), try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M')) AS starttime,
       CAST(trunc(CAST(json_extract(b, '$.duration') AS DOUBLE)) AS INTEGER) AS duration,
       json_extract_string(b, '$.title') AS title,
       CAST(coalesce(CASE WHEN regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(json_extract_string(b, '$.e_date'), '%Y-%m-%d') END,
                     CASE WHEN regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(json_extract_string(b, '$.e_date'), '%m-%d-%y') END) AS DATE) AS e_date
      FROM v WHERE reason IS NULL),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY e_date ORDER BY seq) AS rn FROM f) WHERE rn = 1),
cands AS (SELECT s.*, c.seq AS eseq FROM schedule s JOIN chosen c ON c.e_date = s.e_date
          WHERE s.isdeleted = false AND s.starttime + to_minutes(CAST(s.duration AS BIGINT)) > c.cutoff),
anchor AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY e_date ORDER BY starttime, meetid) AS rn FROM cands) WHERE rn = 1),
applied AS (SELECT c.*, a.meetid AS anchor, a.starttime AS a_start, a.duration AS a_dur
            FROM chosen c JOIN anchor a ON a.e_date = c.e_date WHERE a.meetid = c.edit_meetid),
moved AS (SELECT cs.meetid, ap.anchor, ap.adminid AS n_admin, ap.projectid AS n_project, ap.starttime AS n_start,
                 ap.duration AS n_dur, ap.title AS n_title,
                 (ap.starttime - ap.a_start) + to_minutes(CAST(ap.duration - ap.a_dur AS BIGINT)) AS delta
          FROM cands cs JOIN applied ap ON ap.seq = cs.eseq)
SELECT s.meetid,
       CASE WHEN m.meetid = m.anchor THEN m.n_admin ELSE s.adminid END AS adminid,
       CASE WHEN m.meetid = m.anchor THEN m.n_project ELSE s.projectid END AS projectid,
       CASE WHEN m.meetid = m.anchor THEN m.n_start WHEN m.meetid IS NOT NULL THEN s.starttime + m.delta ELSE s.starttime END AS starttime,
       CASE WHEN m.meetid = m.anchor THEN m.n_dur ELSE s.duration END AS duration,
       CASE WHEN m.meetid = m.anchor THEN m.n_title ELSE s.title END AS title,
       s.e_date, s.isdeleted
FROM schedule s LEFT JOIN moved m ON m.meetid = s.meetid
