-- Per catalog project: team size, live slots, joins, visitors, company and team visitors.
WITH team AS (SELECT DISTINCT projectid, userid FROM participates),
mem AS (SELECT projectid, count(*) AS members FROM team GROUP BY projectid),
sl AS (SELECT projectid, count(*) AS live_slots FROM schedule WHERE isdeleted = false AND projectid IS NOT NULL GROUP BY projectid),
j AS (SELECT projectid, count(DISTINCT meethistoryid) AS joins FROM meethistory WHERE projectid IS NOT NULL GROUP BY projectid),
pairs AS (SELECT DISTINCT projectid, userid FROM meethistory WHERE projectid IS NOT NULL),
v AS (SELECT p.projectid, count(*) AS visitors,
             count(*) FILTER (WHERE u.user_role = 'Company Representative') AS company_visitors,
             count(*) FILTER (WHERE t.userid IS NOT NULL) AS team_visitors
      FROM pairs p LEFT JOIN users u ON u.userid = p.userid
      LEFT JOIN team t ON t.projectid = p.projectid AND t.userid = p.userid GROUP BY p.projectid)
SELECT pr.projectid, pr.project_title, pr.islatest,
       CAST(coalesce(mem.members, 0) AS BIGINT) AS members, CAST(coalesce(sl.live_slots, 0) AS BIGINT) AS live_slots,
       CAST(coalesce(j.joins, 0) AS BIGINT) AS joins, CAST(coalesce(v.visitors, 0) AS BIGINT) AS visitors,
       CAST(coalesce(v.company_visitors, 0) AS BIGINT) AS company_visitors,
       CAST(coalesce(v.team_visitors, 0) AS BIGINT) AS team_visitors
FROM projects pr LEFT JOIN mem USING (projectid) LEFT JOIN sl USING (projectid) LEFT JOIN j USING (projectid)
LEFT JOIN v USING (projectid)
