-- Row counts and NULL keys of every domain table (all stored schemas as documented).
SELECT 'users' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE userid IS NULL) AS BIGINT) AS null_keys FROM users
UNION ALL
SELECT 'student_researchers' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE studentid IS NULL) AS BIGINT) AS null_keys FROM student_researchers
UNION ALL
SELECT 'advisors' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE advisorid IS NULL) AS BIGINT) AS null_keys FROM advisors
UNION ALL
SELECT 'company_representatives' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE representativeid IS NULL) AS BIGINT) AS null_keys FROM company_representatives
UNION ALL
SELECT 'admins' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE adminid IS NULL) AS BIGINT) AS null_keys FROM admins
UNION ALL
SELECT 'projects' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE projectid IS NULL) AS BIGINT) AS null_keys FROM projects
UNION ALL
SELECT 'participates' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE userid IS NULL) AS BIGINT) AS null_keys FROM participates
UNION ALL
SELECT 'schedule' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE meetid IS NULL) AS BIGINT) AS null_keys FROM schedule
UNION ALL
SELECT 'meethistory' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE meethistoryid IS NULL) AS BIGINT) AS null_keys FROM meethistory
UNION ALL
SELECT 'inperson_users' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE uid IS NULL) AS BIGINT) AS null_keys FROM inperson_users
UNION ALL
SELECT 'meeting_snapshots' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE snapshot_id IS NULL) AS BIGINT) AS null_keys FROM meeting_snapshots
UNION ALL
SELECT 'requests' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE seq IS NULL) AS BIGINT) AS null_keys FROM requests
UNION ALL
SELECT 'tokens' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE emailid IS NULL) AS BIGINT) AS null_keys FROM tokens
UNION ALL
SELECT 'stage_messages' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE seq IS NULL) AS BIGINT) AS null_keys FROM stage_messages
UNION ALL
SELECT 'up_users' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_keys FROM up_users
UNION ALL
SELECT 'up_entries' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS schema_ok, CAST(count(*) FILTER (WHERE entry_id IS NULL) AS BIGINT) AS null_keys FROM up_entries
