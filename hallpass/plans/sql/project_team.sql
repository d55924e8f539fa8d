-- Members of each local project in the latest edition, without deleted accounts.
WITH people AS (SELECT user_id,
       CASE WHEN guess THEN upper(first_piece[1]) || first_piece[2:] ELSE first_name END AS first_name,
       CASE WHEN guess THEN regexp_extract(upper(last_piece[1]) || last_piece[2:], '^[^0-9]*') ELSE last_name END AS last_name,
       email,
       CASE user_type WHEN 'professor' THEN 'Advisor' WHEN 'student' THEN 'Student Researcher' ELSE user_type END AS user_role, is_deleted
FROM (SELECT *, first_name IS NULL AND email IS NOT NULL AS guess,
             string_split(split_part(email, '@', 1), '.')[1] AS first_piece,
             string_split(split_part(email, '@', 1), '.')[2] AS last_piece
      FROM up_users)),
teams AS (SELECT DISTINCT project_id, user_id FROM up_entries WHERE kind = 'member' AND session_id = (SELECT session_id FROM up_entries WHERE kind = 'session' ORDER BY start_date DESC NULLS LAST, session_id DESC LIMIT 1)),
described AS (SELECT project_id, title, abstract FROM up_entries WHERE kind = 'project'
              QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY entry_id DESC) = 1)
SELECT p.projectid, u.user_id, d.title, d.abstract, u.first_name, u.last_name, u.email, u.user_role
FROM projects p JOIN teams t ON t.project_id = p.up_projectid JOIN people u ON u.user_id = t.user_id AND NOT u.is_deleted
LEFT JOIN described d ON d.project_id = p.up_projectid
