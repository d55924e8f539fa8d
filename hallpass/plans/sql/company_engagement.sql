-- Room visits of each company's representatives.
WITH staff AS (SELECT DISTINCT lower(trim(company_name, ' ')) AS company, userid FROM company_representatives WHERE trim(company_name, ' ') <> ''),
visits AS (SELECT DISTINCT meethistoryid, userid, projectid FROM meethistory WHERE projectid IS NOT NULL)
SELECT company, count(DISTINCT s.userid) AS representatives, count(DISTINCT v.userid) AS visitors,
       count(DISTINCT v.projectid) AS rooms, count(v.meethistoryid) AS visits,
       company IN (SELECT lower(trim(title, ' ')) FROM up_entries WHERE kind = 'sponsor' AND title IS NOT NULL AND session_id = (SELECT session_id FROM up_entries WHERE kind = 'session' ORDER BY start_date DESC NULLS LAST, session_id DESC LIMIT 1)) AS is_sponsor
FROM staff s LEFT JOIN visits v ON v.userid = s.userid GROUP BY company
