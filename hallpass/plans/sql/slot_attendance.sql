-- Distinct visitors and joins of each live project slot while it runs.
SELECT s.meetid, s.projectid, s.e_date,
       CAST(count(DISTINCT m.userid) AS BIGINT) AS visitors,
       CAST(count(DISTINCT m.meethistoryid) AS BIGINT) AS joins
FROM schedule s
LEFT JOIN meethistory m
  ON m.projectid = s.projectid AND m.jointime >= s.starttime
 AND m.jointime < s.starttime + to_minutes(CAST(s.duration AS BIGINT))
WHERE s.projectid IS NOT NULL AND s.isdeleted = false
GROUP BY s.meetid, s.projectid, s.e_date
