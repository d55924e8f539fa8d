-- Memberships given at registration against those of the registry.
WITH pairs AS (
  SELECT lower(trim(u.email, ' ')) AS email, p.up_projectid, 1 AS side
  FROM participates m JOIN users u USING (userid) JOIN projects p USING (projectid) WHERE p.islatest AND p.up_sessionid = (SELECT coalesce(max(up_sessionid), 1) FROM projects WHERE islatest)
  UNION
  SELECT lower(trim(u.email, ' ')), e.project_id, 2
  FROM up_entries e JOIN up_users u USING (user_id)
  WHERE e.kind = 'member' AND e.session_id = (SELECT coalesce(max(up_sessionid), 1) FROM projects WHERE islatest) AND e.project_id IS NOT NULL AND NOT u.is_deleted)
SELECT email, up_projectid, CASE sum(side) WHEN 1 THEN 'local_only' WHEN 2 THEN 'upstream_only' ELSE 'both' END AS status
FROM pairs WHERE email <> '' GROUP BY email, up_projectid
