-- Sign-in identity data per account with an e-mail.
WITH s AS (SELECT userid, bool_or(ispm) AS ispm FROM student_researchers GROUP BY userid),
a AS (SELECT userid, min(adminid) AS adminid FROM admins GROUP BY userid)
SELECT u.email, u.userid, u.user_role, s.ispm, a.adminid
FROM users u LEFT JOIN s USING (userid) LEFT JOIN a USING (userid) WHERE u.email IS NOT NULL
