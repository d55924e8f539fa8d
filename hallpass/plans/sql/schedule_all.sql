-- Live slots numbered by start time, then meetid.
SELECT *, row_number() OVER (ORDER BY starttime, meetid) AS pos FROM schedule WHERE isdeleted = false
