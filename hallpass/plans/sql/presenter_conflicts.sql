-- Pairs of overlapping slots that one team member presents in.
WITH slots AS (SELECT DISTINCT m.userid, s.meetid, s.starttime, s.starttime + to_minutes(s.duration) AS endtime
               FROM schedule s JOIN participates m USING (projectid) WHERE NOT s.isdeleted AND s.duration > 0)
SELECT a.userid, a.meetid AS first_meetid, b.meetid AS second_meetid,
       greatest(a.starttime, b.starttime) AS overlap_start, least(a.endtime, b.endtime) AS overlap_end
FROM slots a JOIN slots b ON a.userid = b.userid AND a.meetid < b.meetid AND a.starttime < b.endtime AND b.starttime < a.endtime
