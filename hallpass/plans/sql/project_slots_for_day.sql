-- Live project slots of 2026-04-15 numbered by start time, then meetid.
SELECT *, row_number() OVER (ORDER BY starttime, meetid) AS pos
FROM schedule WHERE isdeleted = false AND e_date = DATE '2026-04-15' AND projectid IS NOT NULL
