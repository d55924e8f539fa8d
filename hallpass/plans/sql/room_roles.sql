-- Per (user, room) joined: team membership, admin flag and video role.
WITH p AS (SELECT DISTINCT userid, projectid FROM meethistory),
m AS (SELECT DISTINCT userid, projectid FROM participates),
a AS (SELECT DISTINCT userid FROM admins)
SELECT p.userid, p.projectid, (m.userid IS NOT NULL) AS is_member, (a.userid IS NOT NULL) AS is_admin,
       CASE WHEN a.userid IS NOT NULL OR (p.projectid IS NOT NULL AND m.userid IS NOT NULL) THEN 'moderator' ELSE 'viewer' END AS role
FROM p LEFT JOIN m ON m.userid = p.userid AND m.projectid = p.projectid LEFT JOIN a ON a.userid = p.userid
