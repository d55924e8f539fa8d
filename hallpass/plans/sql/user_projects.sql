-- Role, name and sorted project ids per account.
WITH p AS (SELECT userid, list_sort(list(DISTINCT projectid)) AS project_ids FROM participates GROUP BY userid)
SELECT u.userid, u.user_role, u.first_name, u.last_name, p.project_ids FROM users u LEFT JOIN p USING (userid)
