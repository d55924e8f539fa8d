-- Current catalog rows of the held edition.
WITH s AS (SELECT coalesce(max(up_sessionid), 1) AS sid FROM projects WHERE islatest = true)
SELECT projectid AS project_id, project_title AS title, project_abstract AS abstract
FROM projects, s WHERE islatest = true AND up_sessionid = s.sid
