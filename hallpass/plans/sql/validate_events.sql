-- Schedule create and update items split by the strict event rules.
WITH cr AS (SELECT DISTINCT seq, body FROM requests WHERE method = 'POST' AND route = '/api/conf/schedule/events'),
crv AS (SELECT seq, CASE WHEN json_valid(body) THEN body END AS body FROM cr),
crok AS (SELECT seq, body FROM crv WHERE coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.eventList') = 'ARRAY', false)),
items AS (SELECT seq, CAST(generate_subscripts(json_extract(body, '$.eventList[*]'), 1) - 1 AS INTEGER) AS item,
                 unnest(json_extract(body, '$.eventList[*]')) AS b FROM crok),
create_items AS (SELECT seq, item, 'create' AS kind, b, coalesce(CASE WHEN NOT coalesce(coalesce(json_type(b, '$.adminid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'adminid' WHEN NOT coalesce((coalesce(json_type(b, '$.starttime') = 'VARCHAR', false) AND ((regexp_full_match(json_extract_string(b, '$.starttime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AND try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.starttime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M:%S') IS NOT NULL))), false) THEN 'starttime' WHEN NOT coalesce(coalesce(json_type(b, '$.duration') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'duration' WHEN NOT coalesce((coalesce(json_type(b, '$.title') = 'VARCHAR', false) AND length(json_extract_string(b, '$.title')) > 0), false) THEN 'title' WHEN NOT coalesce((coalesce(json_type(b, '$.e_date') = 'VARCHAR', false) AND ((regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.e_date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.e_date'), '%m-%d-%y') IS NOT NULL))), false) THEN 'e_date' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['adminid', 'starttime', 'duration', 'title', 'e_date', 'projectid'], k))) > 0 THEN 'unknown_key' END) AS reason FROM items),
create_bad AS (SELECT seq, CAST(NULL AS INTEGER) AS item, 'create' AS kind, NULL AS b, 'body' AS reason
               FROM crv WHERE NOT coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.eventList') = 'ARRAY', false)),
up AS (SELECT DISTINCT seq, body FROM requests WHERE method = 'PUT' AND route = '/api/conf/schedule/events/:eventID'),
upv AS (SELECT seq, CASE WHEN json_valid(body) THEN body END AS b FROM up),
update_items AS (SELECT seq, CASE WHEN coalesce(json_type(b) = 'OBJECT', false) THEN 0 END AS item, 'update' AS kind, b,
                        CASE WHEN NOT coalesce(json_type(b) = 'OBJECT', false) THEN 'body' ELSE coalesce(CASE WHEN NOT coalesce(coalesce(json_type(b, '$.adminid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'adminid' WHEN NOT coalesce((coalesce(json_type(b, '$.starttime') = 'VARCHAR', false) AND ((regexp_full_match(json_extract_string(b, '$.starttime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AND try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.starttime'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(json_extract_string(b, '$.starttime'), '%Y-%m-%d %H:%M:%S') IS NOT NULL))), false) THEN 'starttime' WHEN NOT coalesce(coalesce(json_type(b, '$.duration') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false), false) THEN 'duration' WHEN NOT coalesce((coalesce(json_type(b, '$.title') = 'VARCHAR', false) AND length(json_extract_string(b, '$.title')) > 0), false) THEN 'title' WHEN NOT coalesce((coalesce(json_type(b, '$.e_date') = 'VARCHAR', false) AND ((regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.e_date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.e_date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.e_date'), '%m-%d-%y') IS NOT NULL))), false) THEN 'e_date' WHEN NOT coalesce((coalesce(json_type(b, '$.eventID') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.eventID') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.eventID'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'eventID' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['adminid', 'starttime', 'duration', 'title', 'e_date', 'projectid', 'eventID'], k))) > 0 THEN 'unknown_key' END) END AS reason
                 FROM upv),
all_items AS (SELECT * FROM create_items UNION ALL SELECT * FROM create_bad UNION ALL SELECT * FROM update_items)
SELECT seq, item, kind, reason IS NULL AS valid, reason FROM all_items
