-- Slot-by-id requests answered with the live slot they name.
WITH r AS (SELECT DISTINCT seq, body FROM requests
           WHERE method = 'GET' AND route = '/api/conf/schedule/events/:eventID'),
p AS (SELECT seq, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                        AND json_type(body, '$.eventID') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                        AND CAST(json_extract(body, '$.eventID') AS DOUBLE) = floor(CAST(json_extract(body, '$.eventID') AS DOUBLE))
                       THEN CAST(CAST(json_extract(body, '$.eventID') AS DOUBLE) AS BIGINT) END AS eventid
      FROM r)
SELECT p.seq, p.eventid, s.meetid IS NOT NULL AS found, s.title, s.starttime, s.duration, s.e_date, s.projectid
FROM p LEFT JOIN schedule s ON s.meetid = p.eventid AND s.isdeleted = false
