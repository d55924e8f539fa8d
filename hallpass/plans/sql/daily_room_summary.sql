-- Per day and room: live slots, distinct joins and distinct visitors.
WITH t AS (SELECT CAST(jointime AS DATE) AS day, projectid, count(DISTINCT meethistoryid) AS joins,
                  count(DISTINCT userid) AS visitors FROM meethistory GROUP BY ALL),
p AS (SELECT e_date AS day, projectid, count(*) AS slots FROM schedule WHERE isdeleted = false GROUP BY ALL)
SELECT coalesce(t.day, p.day) AS day, CASE WHEN t.day IS NOT NULL THEN t.projectid ELSE p.projectid END AS projectid,
       CAST(coalesce(p.slots, 0) AS BIGINT) AS slots, CAST(coalesce(t.joins, 0) AS BIGINT) AS joins,
       CAST(coalesce(t.visitors, 0) AS BIGINT) AS visitors
FROM t FULL OUTER JOIN p ON t.day = p.day AND t.projectid IS NOT DISTINCT FROM p.projectid
