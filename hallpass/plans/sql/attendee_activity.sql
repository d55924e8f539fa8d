-- Per registered user with joins: days online, rooms, stage joins, joins, first and last join.
WITH j AS (SELECT DISTINCT meethistoryid, userid, projectid, jointime FROM meethistory)
SELECT j.userid, u.user_role, CAST(count(DISTINCT CAST(jointime AS DATE)) AS BIGINT) AS online_days,
       CAST(count(DISTINCT projectid) AS BIGINT) AS rooms, CAST(count(*) FILTER (WHERE projectid IS NULL) AS BIGINT) AS stage_joins,
       CAST(count(*) AS BIGINT) AS joins, min(jointime) AS first_join, max(jointime) AS last_join
FROM j JOIN users u ON u.userid = j.userid GROUP BY j.userid, u.user_role
