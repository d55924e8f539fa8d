-- Distinct team memberships with names, role, title and both validation flags.
SELECT DISTINCT pa.userid, pa.projectid, u.first_name, u.last_name, u.user_role, pr.project_title,
       s.validatedmember AS student_validated, a.validatedmember AS advisor_validated
FROM participates pa JOIN users u ON u.userid = pa.userid JOIN projects pr ON pr.projectid = pa.projectid
LEFT JOIN student_researchers s ON s.userid = pa.userid LEFT JOIN advisors a ON a.userid = pa.userid
