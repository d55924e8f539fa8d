-- Live slots of 2026-04-15 not finished at 12:00.
SELECT *, row_number() OVER (ORDER BY starttime, meetid) AS pos
FROM schedule WHERE isdeleted = false AND e_date = DATE '2026-04-15'
  AND starttime + to_minutes(CAST(duration AS BIGINT)) > TIMESTAMP '2026-04-15 12:00:00'
