-- Signed-in sessions per local hour, from the reconstructed login sessions.
WITH si AS (
WITH r AS (SELECT DISTINCT * FROM requests),
a AS (SELECT DISTINCT userid FROM admins),
e AS (SELECT r.*,
             CASE WHEN r.route IN ('/api/auth/login', '/api/auth/register') AND r.userid IS NOT NULL THEN 'in'
                  WHEN r.route = '/api/auth/logout' THEN 'out' END AS ev,
             (r.route = '/api/auth/login' AND a.userid IS NOT NULL) AS adm
      FROM r LEFT JOIN a ON a.userid = r.userid),
e2 AS (SELECT * FROM e WHERE ev IS NOT NULL AND sid IS NOT NULL),
n AS (SELECT *, first_value(CASE WHEN ev = 'out' THEN ts END IGNORE NULLS) OVER w AS n_out,
                first_value(CASE WHEN ev = 'in' THEN ts END IGNORE NULLS) OVER w AS n_in
      FROM e2 WINDOW w AS (PARTITION BY sid ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
f AS (SELECT *, least(ts + INTERVAL 12 HOUR, coalesce(n_out, ts + INTERVAL 12 HOUR), coalesce(n_in, ts + INTERVAL 12 HOUR)) AS end_ts FROM n WHERE ev = 'in')
SELECT seq, sid, userid, coalesce(adm, false) AS is_admin, ts AS start_ts, end_ts,
       CASE WHEN n_in = end_ts THEN 'replaced' WHEN n_out = end_ts THEN 'logout' ELSE 'expiry' END AS ended_by
FROM f
),
h AS (SELECT seq, is_admin, unnest(range(epoch_us(start_ts) // 3600000000, (epoch_us(end_ts) - 1) // 3600000000 + 1)) AS h
      FROM si WHERE end_ts > start_ts)
SELECT CAST(make_timestamp(h * 3600000000) AS DATE) AS day, CAST(hour(make_timestamp(h * 3600000000)) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE is_admin) AS BIGINT) AS admin_sessions
FROM h GROUP BY h
