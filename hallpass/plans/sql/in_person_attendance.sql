-- Walk-in check-ins grouped exactly as typed.
SELECT user_role, major, department, gender, grad_date, live_date, count(*) AS n
FROM inperson_users GROUP BY ALL
