-- One canonical local id per upstream project: latest rows first, then the greatest id.
SELECT projectid, up_projectid,
       first_value(projectid) OVER (PARTITION BY up_projectid ORDER BY coalesce(islatest, false) DESC, projectid DESC) AS canonical_projectid
FROM projects
