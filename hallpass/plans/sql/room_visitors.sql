-- Distinct registered visitors of each project room, with their role.
SELECT DISTINCT m.projectid, m.userid, u.user_role
FROM meethistory m JOIN users u ON u.userid = m.userid WHERE m.projectid IS NOT NULL
