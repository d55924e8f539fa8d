-- All accounts without the password column.
SELECT userid, first_name, last_name, email, user_role, gender, verifiedemail FROM users
