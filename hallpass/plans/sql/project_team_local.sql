-- Project members from the local tables, one row per student row.
SELECT pr.projectid, pr.project_title, pr.project_abstract, u.userid, u.first_name, u.last_name, u.user_role,
       s.ispm, s.grad_date
FROM projects pr JOIN participates pa ON pa.projectid = pr.projectid JOIN users u ON u.userid = pa.userid
LEFT JOIN student_researchers s ON s.userid = u.userid
