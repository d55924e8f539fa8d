-- Schedule after appending the valid, authorized create items under fresh ids.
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
cr AS (SELECT DISTINCT seq, body FROM requests WHERE method = 'POST' AND route = '/api/conf/schedule/events'),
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
all_items AS (SELECT * FROM create_items UNION ALL SELECT * FROM create_bad UNION ALL SELECT * FROM update_items),
ok AS (SELECT i.seq, i.item, i.b FROM create_items i JOIN audit a ON a.seq = i.seq
       WHERE i.reason IS NULL AND a.status = 200),
top AS (SELECT coalesce(max(meetid), 0) AS m FROM schedule),
new AS (SELECT top.m + row_number() OVER (ORDER BY seq, item) AS meetid, CAST(trunc(CAST(json_extract(b, '$.adminid') AS DOUBLE)) AS BIGINT) AS adminid,
       CASE WHEN coalesce(json_type(b, '$.projectid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) AND CAST(json_extract(b, '$.projectid') AS DOUBLE) = floor(CAST(json_extract(b, '$.projectid') AS DOUBLE))
            THEN CAST(CAST(json_extract(b, '$.projectid') AS DOUBLE) AS BIGINT) END AS projectid,
       coalesce(try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M:%S'), try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M')) AS starttime,
       CAST(trunc(CAST(json_extract(b, '$.duration') AS DOUBLE)) AS INTEGER) AS duration,
       json_extract_string(b, '$.title') AS title,
       CAST(coalesce(CASE WHEN regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(json_extract_string(b, '$.e_date'), '%Y-%m-%d') END,
                     CASE WHEN regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(json_extract_string(b, '$.e_date'), '%m-%d-%y') END) AS DATE) AS e_date, false AS isdeleted FROM ok, top)
SELECT * FROM schedule
UNION ALL
SELECT meetid, adminid, projectid, starttime, duration, title, e_date, isdeleted FROM new
