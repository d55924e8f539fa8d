-- Signed join links for every user and room they joined (prefix https://video.example.org/api, secret k3y).
WITH p AS (SELECT DISTINCT userid, projectid FROM meethistory),
m AS (SELECT DISTINCT userid, projectid FROM participates),
a AS (SELECT DISTINCT userid FROM admins),
rr AS (SELECT p.userid, p.projectid,
              CASE WHEN a.userid IS NOT NULL OR (p.projectid IS NOT NULL AND m.userid IS NOT NULL) THEN 'moderator' ELSE 'viewer' END AS role
       FROM p LEFT JOIN m ON m.userid = p.userid AND m.projectid = p.projectid LEFT JOIN a ON a.userid = p.userid)
SELECT rr.userid, rr.projectid, rr.role, 'https://video.example.org/api/' || 'join' || '?' || 'meetingID=' || replace(replace(replace(url_encode(CASE WHEN rr.projectid IS NULL THEN 'stage' ELSE '0' || CAST(rr.projectid AS VARCHAR) END), '%20', '+'), '~', '%7E'), '%2A', '*') || '&fullName=' || replace(replace(replace(url_encode(coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '')), '%20', '+'), '~', '%7E'), '%2A', '*') || '&userID=' || replace(replace(replace(url_encode(CAST(rr.userid AS VARCHAR)), '%20', '+'), '~', '%7E'), '%2A', '*') || '&role=' || replace(replace(replace(url_encode(rr.role), '%20', '+'), '~', '%7E'), '%2A', '*') || '&password=' || replace(replace(replace(url_encode(CASE WHEN rr.role = 'moderator' THEN 'modpw' ELSE 'attpw' END), '%20', '+'), '~', '%7E'), '%2A', '*') || '&checksum=' || sha1('join' || 'meetingID=' || replace(replace(replace(url_encode(CASE WHEN rr.projectid IS NULL THEN 'stage' ELSE '0' || CAST(rr.projectid AS VARCHAR) END), '%20', '+'), '~', '%7E'), '%2A', '*') || '&fullName=' || replace(replace(replace(url_encode(coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '')), '%20', '+'), '~', '%7E'), '%2A', '*') || '&userID=' || replace(replace(replace(url_encode(CAST(rr.userid AS VARCHAR)), '%20', '+'), '~', '%7E'), '%2A', '*') || '&role=' || replace(replace(replace(url_encode(rr.role), '%20', '+'), '~', '%7E'), '%2A', '*') || '&password=' || replace(replace(replace(url_encode(CASE WHEN rr.role = 'moderator' THEN 'modpw' ELSE 'attpw' END), '%20', '+'), '~', '%7E'), '%2A', '*') || 'k3y') AS url
FROM rr JOIN users u ON u.userid = rr.userid
