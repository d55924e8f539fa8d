-- The mail that belongs to each stored token.
SELECT emailid, userid, email AS recipient,
       CASE type WHEN 'verify' THEN 'Confirm your email address' ELSE 'Reset your password' END AS subject,
       'https://conf.example.org' || CASE type WHEN 'verify' THEN '/api/auth/verify/' ELSE '/changePassword/' END || userid || '/' || euuid AS link
FROM tokens JOIN users USING (userid) WHERE type IN ('verify', 'password') AND email IS NOT NULL
