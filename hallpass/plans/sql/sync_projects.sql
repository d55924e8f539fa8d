-- The catalog brought up to the latest edition.
WITH latest AS (SELECT (SELECT session_id FROM up_entries WHERE kind = 'session' ORDER BY start_date DESC NULLS LAST, session_id DESC LIMIT 1) AS id, (SELECT session_id FROM up_entries WHERE kind = 'session' ORDER BY start_date DESC NULLS LAST, session_id DESC LIMIT 1) <> (SELECT coalesce(max(up_sessionid), 1) FROM projects WHERE islatest) AS due),
wanted AS (SELECT project_id, title, abstract FROM up_entries, latest WHERE kind = 'project' AND session_id = id AND project_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY entry_id DESC) = 1)
SELECT projectid, up_projectid, up_sessionid, project_title, project_abstract,
       CASE WHEN due AND up_sessionid = id AND up_projectid IN (SELECT project_id FROM wanted) THEN true
            WHEN due AND islatest THEN false ELSE islatest END AS islatest
FROM projects, latest
UNION ALL
SELECT (SELECT coalesce(max(projectid), 0) FROM projects) + row_number() OVER (ORDER BY project_id), project_id, id, title, abstract, true
FROM wanted, latest
WHERE due AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.up_projectid = project_id AND p.up_sessionid = id)
