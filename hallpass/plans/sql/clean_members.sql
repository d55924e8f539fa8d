-- Upstream accounts; missing names are taken from the e-mail address.
SELECT user_id,
       CASE WHEN guess THEN upper(first_piece[1]) || first_piece[2:] ELSE first_name END AS first_name,
       CASE WHEN guess THEN regexp_extract(upper(last_piece[1]) || last_piece[2:], '^[^0-9]*') ELSE last_name END AS last_name,
       email,
       CASE user_type WHEN 'professor' THEN 'Advisor' WHEN 'student' THEN 'Student Researcher' ELSE user_type END AS user_role
FROM (SELECT *, first_name IS NULL AND email IS NOT NULL AS guess,
             string_split(split_part(email, '@', 1), '.')[1] AS first_piece,
             string_split(split_part(email, '@', 1), '.')[2] AS last_piece
      FROM up_users)
