-- One profile per account with role details, smallest admin id and sorted project ids.
WITH s AS (SELECT userid, department, grad_date, ispm FROM (
             SELECT *, row_number() OVER (PARTITION BY userid ORDER BY studentid) AS rn FROM student_researchers) WHERE rn = 1),
c AS (SELECT userid, company_name FROM (
        SELECT *, row_number() OVER (PARTITION BY userid ORDER BY representativeid) AS rn FROM company_representatives) WHERE rn = 1),
a AS (SELECT userid, min(adminid) AS adminid FROM admins GROUP BY userid),
p AS (SELECT userid, list_sort(list(DISTINCT projectid)) AS project_ids FROM participates GROUP BY userid)
SELECT u.userid, u.first_name, u.last_name, u.email, u.user_role, u.gender, u.verifiedemail,
       s.department, s.grad_date, s.ispm, c.company_name, a.adminid, p.project_ids
FROM users u LEFT JOIN s USING (userid) LEFT JOIN c USING (userid) LEFT JOIN a USING (userid) LEFT JOIN p USING (userid)
