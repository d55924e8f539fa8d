-- Registration e-mails, how many requests carry them and whether an account holds them.
WITH r AS (SELECT DISTINCT seq, CASE WHEN json_valid(body) THEN body END AS b FROM requests WHERE route = '/api/auth/register'),
e AS (SELECT seq, json_extract_string(b, '$.email') AS email FROM r
      WHERE coalesce(json_type(b) = 'OBJECT' AND json_type(b, '$.email') = 'VARCHAR', false)),
c AS (SELECT email, count(*) AS requests FROM e GROUP BY email),
h AS (SELECT DISTINCT email FROM users WHERE email IS NOT NULL)
SELECT c.email, h.email IS NOT NULL AS registered, CAST(c.requests AS BIGINT) AS requests FROM c LEFT JOIN h ON h.email = c.email
