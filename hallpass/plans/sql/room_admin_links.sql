-- Signed create, info, running and end links of every current project room and the main stage.
WITH r AS (SELECT projectid, coalesce(project_title, '') AS name FROM projects WHERE islatest = true
           UNION ALL SELECT CAST(NULL AS BIGINT), 'Main Stage'),
c AS (SELECT unnest(['create', 'getMeetingInfo', 'isMeetingRunning', 'end']) AS call),
x AS (SELECT r.projectid, c.call, CASE WHEN c.call = 'create' THEN 'name=' || replace(replace(replace(url_encode(r.name), '%20', '+'), '~', '%7E'), '%2A', '*') || '&meetingID=' || replace(replace(replace(url_encode(CASE WHEN r.projectid IS NULL THEN 'stage' ELSE '0' || CAST(r.projectid AS VARCHAR) END), '%20', '+'), '~', '%7E'), '%2A', '*') || '&moderatorPW=modpw&attendeePW=attpw' WHEN c.call = 'end' THEN 'meetingID=' || replace(replace(replace(url_encode(CASE WHEN r.projectid IS NULL THEN 'stage' ELSE '0' || CAST(r.projectid AS VARCHAR) END), '%20', '+'), '~', '%7E'), '%2A', '*') || '&password=modpw' ELSE 'meetingID=' || replace(replace(replace(url_encode(CASE WHEN r.projectid IS NULL THEN 'stage' ELSE '0' || CAST(r.projectid AS VARCHAR) END), '%20', '+'), '~', '%7E'), '%2A', '*') END AS q FROM r, c)
SELECT projectid, call, 'https://video.example.org/api/' || call || '?' || q || '&checksum=' || sha1(call || q || 'k3y') AS url FROM x
