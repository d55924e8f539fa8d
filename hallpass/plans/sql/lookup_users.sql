-- Password-reset requests resolved against the accounts.
WITH r AS (SELECT DISTINCT seq, body FROM requests WHERE route = '/api/auth/forgot-pass'),
o AS (SELECT seq, body FROM r WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
p AS (SELECT seq,
             CASE WHEN json_type(body, '$.user_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                   AND CAST(json_extract(body, '$.user_id') AS DOUBLE) = floor(CAST(json_extract(body, '$.user_id') AS DOUBLE))
                  THEN CAST(CAST(json_extract(body, '$.user_id') AS DOUBLE) AS BIGINT) END AS user_id,
             CASE WHEN json_type(body, '$.email') = 'VARCHAR' THEN json_extract_string(body, '$.email') END AS email
      FROM o),
e AS (SELECT email, min(userid) AS id_by_email FROM users WHERE email IS NOT NULL GROUP BY email)
SELECT p.seq, p.user_id, p.email,
       CASE WHEN u.userid IS NOT NULL THEN coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') END AS name,
       u.email AS user_email, coalesce(u.email = p.email, false) AS email_matches, e.id_by_email
FROM p LEFT JOIN users u ON u.userid = p.user_id LEFT JOIN e ON e.email = p.email
