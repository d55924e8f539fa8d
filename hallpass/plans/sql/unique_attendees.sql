-- People per day by where they appeared; an e-mail address names a person.
WITH seen AS (
  SELECT CAST(jointime AS DATE) AS day, coalesce(nullif(lower(trim(email, ' ')), ''), '#' || h.userid) AS person, 1 AS side
  FROM meethistory h LEFT JOIN users u ON u.userid = h.userid
  UNION
  SELECT live_date, lower(trim(email, ' ')), 2 FROM inperson_users WHERE trim(email, ' ') <> ''),
people AS (SELECT day, person, sum(side) AS sides FROM seen GROUP BY day, person),
blank AS (SELECT live_date AS day, count(*) AS n FROM inperson_users WHERE coalesce(trim(email, ' '), '') = '' GROUP BY live_date)
SELECT day, count(person) AS people, count(*) FILTER (WHERE sides = 1) AS online_only, count(*) FILTER (WHERE sides = 2) AS on_site_only,
       count(*) FILTER (WHERE sides = 3) AS both_channels, coalesce(any_value(n), 0) AS unidentified
FROM people FULL JOIN blank USING (day) WHERE day IS NOT NULL GROUP BY day
