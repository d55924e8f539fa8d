-- The edition the catalog holds (1 when nothing is latest) and its project count.
SELECT CAST(coalesce(max(up_sessionid), 1) AS BIGINT) AS session_id, CAST(count(*) AS BIGINT) AS projects
FROM projects WHERE islatest = true
