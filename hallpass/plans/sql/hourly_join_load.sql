-- Join load per day and hour, with the busiest project room (ties to the smaller id).
WITH j AS (SELECT DISTINCT meethistoryid, userid, projectid, jointime FROM meethistory),
o AS (SELECT CAST(jointime AS DATE) AS day, CAST(hour(jointime) AS INT) AS hour, count(*) AS joins,
             count(DISTINCT userid) AS users, count(*) FILTER (WHERE projectid IS NULL) AS stage_joins
      FROM j GROUP BY ALL),
r AS (SELECT CAST(jointime AS DATE) AS day, CAST(hour(jointime) AS INT) AS hour, projectid, count(*) AS c
      FROM j WHERE projectid IS NOT NULL GROUP BY ALL),
t AS (SELECT day, hour, projectid AS top_projectid,
             row_number() OVER (PARTITION BY day, hour ORDER BY c DESC, projectid) AS rn FROM r)
SELECT o.day, o.hour, CAST(o.joins AS BIGINT) AS joins, CAST(o.users AS BIGINT) AS users,
       CAST(o.stage_joins AS BIGINT) AS stage_joins, t.top_projectid
FROM o LEFT JOIN t ON t.day = o.day AND t.hour = o.hour AND t.rn = 1
