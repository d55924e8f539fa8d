-- One row per join id with its local day.
SELECT DISTINCT meethistoryid, userid, projectid, jointime, CAST(jointime AS DATE) AS day FROM meethistory
