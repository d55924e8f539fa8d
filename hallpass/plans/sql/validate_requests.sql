-- Other logged requests checked against their route's field rules.
WITH r AS (SELECT DISTINCT seq, method, route, body AS b FROM requests WHERE (route = '/api/auth/login') OR (route = '/api/conf/announcement' AND method = 'POST') OR (route = '/api/auth/forgot-pass') OR (route = '/api/video/join') OR (route = '/api/video/end') OR (route = '/api/video/join-stage') OR (route = '/api/conf/qna/info') OR (route = '/api/conf/validate-member') OR (route = '/api/conf/validateResearchMember') OR (route = '/api/conf/schedule/projects') OR (route = '/api/conf/rooms/status') OR (route = '/api/conf/schedule/events' AND method = 'GET') OR (route = '/api/auth/verify/:userID/:euuid') OR (route = '/api/conf/announcement/:announcementID' AND method = 'DELETE') OR (route = '/api/conf/schedule/events/:eventID' AND method = 'GET') OR (route = '/api/conf/schedule/events/:eventID' AND method = 'DELETE')),
v AS (SELECT seq, method, route, CASE WHEN json_valid(b) THEN b END AS b FROM r),
o AS (SELECT *, coalesce(json_type(b) = 'OBJECT', false) AS is_obj FROM v),
x AS (SELECT seq, route, CASE WHEN NOT is_obj THEN 'body' WHEN (route = '/api/auth/login') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.email') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.email'), '[^@\s]+@([^@\s.]+\.)+(com|net|org|edu)')), false) THEN 'email' WHEN NOT coalesce((coalesce(json_type(b, '$.password') = 'VARCHAR', false) AND length(json_extract_string(b, '$.password')) > 0), false) THEN 'password' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['email', 'password'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/announcement' AND method = 'POST') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.message') = 'VARCHAR', false) AND length(json_extract_string(b, '$.message')) > 0), false) THEN 'message' WHEN NOT coalesce((coalesce(json_type(b, '$.date') = 'VARCHAR', false) AND coalesce(((regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%m-%d-%y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(json_extract_string(b, '$.date'), '%m/%d/%Y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') AND try_strptime(replace(substr(json_extract_string(b, '$.date'), 1, 16), 'T', ' '), '%Y-%m-%d %H:%M') IS NOT NULL)), false)), false) THEN 'date' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['message', 'date'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/auth/forgot-pass') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.user_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.user_id') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.user_id'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'user_id' WHEN NOT coalesce((coalesce(json_type(b, '$.euuid') = 'VARCHAR', false) AND length(json_extract_string(b, '$.euuid')) > 0), false) THEN 'euuid' WHEN NOT coalesce((json_type(b, '$.new_password') IS NULL OR (coalesce(json_type(b, '$.new_password') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.new_password'), '[a-zA-Z0-9!@#$%^&*()]{3,30}'))), false) THEN 'new_password' WHEN NOT coalesce((json_type(b, '$.email') IS NULL OR (coalesce(json_type(b, '$.email') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.email'), '[^@\s]+@([^@\s.]+\.)+(com|net|org|edu)'))), false) THEN 'email' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['user_id', 'euuid', 'new_password', 'email'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/video/join') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.meeting_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.meeting_id') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.meeting_id'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'meeting_id' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['meeting_id'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/video/end') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.meeting_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.meeting_id') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.meeting_id'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'meeting_id' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['meeting_id'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/video/join-stage') THEN CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains([], k))) > 0 THEN 'unknown_key' END WHEN (route = '/api/conf/qna/info') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.meeting_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.meeting_id') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.meeting_id'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'meeting_id' WHEN NOT coalesce((json_type(b, '$.bbb') IS NULL OR (coalesce(json_type(b, '$.bbb') = 'BOOLEAN', false) OR (coalesce(json_type(b, '$.bbb') = 'VARCHAR', false) AND json_extract_string(b, '$.bbb') IN ('true', 'false')))), false) THEN 'bbb' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['meeting_id', 'bbb'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/validate-member') THEN coalesce(CASE WHEN NOT coalesce(coalesce(json_type(b, '$.meeting_ids') = 'ARRAY', false), false) THEN 'meeting_ids' WHEN NOT coalesce((coalesce(json_type(b, '$.email') = 'VARCHAR', false) AND length(json_extract_string(b, '$.email')) > 0), false) THEN 'email' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['meeting_ids', 'email'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/validateResearchMember') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.userid') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.userid') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.userid'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'userid' WHEN NOT coalesce((coalesce(json_type(b, '$.user_role') = 'VARCHAR', false) AND (length(json_extract_string(b, '$.user_role')) + length(regexp_replace(json_extract_string(b, '$.user_role'), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 1 AND 30), false) THEN 'user_role' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['userid', 'user_role'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/schedule/projects') THEN coalesce(CASE WHEN NOT coalesce((json_type(b, '$.session_id') IS NULL OR (coalesce(json_type(b, '$.session_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.session_id') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.session_id'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))), false) THEN 'session_id' WHEN NOT coalesce((json_type(b, '$.update') IS NULL OR (coalesce(json_type(b, '$.update') = 'BOOLEAN', false) OR (coalesce(json_type(b, '$.update') = 'VARCHAR', false) AND json_extract_string(b, '$.update') IN ('true', 'false')))), false) THEN 'update' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['session_id', 'update'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/rooms/status') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.date') = 'VARCHAR', false) AND coalesce(((regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%m-%d-%y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(json_extract_string(b, '$.date'), '%m/%d/%Y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') AND try_strptime(replace(substr(json_extract_string(b, '$.date'), 1, 16), 'T', ' '), '%Y-%m-%d %H:%M') IS NOT NULL)), false)), false) THEN 'date' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['date'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/schedule/events' AND method = 'GET') THEN coalesce(CASE WHEN NOT coalesce((json_type(b, '$.upcoming') IS NULL OR (coalesce(json_type(b, '$.upcoming') = 'BOOLEAN', false) OR (coalesce(json_type(b, '$.upcoming') = 'VARCHAR', false) AND json_extract_string(b, '$.upcoming') IN ('true', 'false')))), false) THEN 'upcoming' WHEN NOT coalesce((NOT (coalesce(json_type(b, '$.upcoming') = 'BOOLEAN' AND CAST(json_extract(b, '$.upcoming') AS BOOLEAN), false) OR coalesce(coalesce(json_type(b, '$.upcoming') = 'VARCHAR', false) AND json_extract_string(b, '$.upcoming') = 'true', false)) OR (coalesce(json_type(b, '$.time') = 'VARCHAR', false) AND length(json_extract_string(b, '$.time')) > 0)), false) THEN 'time' WHEN NOT coalesce((NOT (coalesce(json_type(b, '$.upcoming') = 'BOOLEAN' AND CAST(json_extract(b, '$.upcoming') AS BOOLEAN), false) OR coalesce(coalesce(json_type(b, '$.upcoming') = 'VARCHAR', false) AND json_extract_string(b, '$.upcoming') = 'true', false)) OR (coalesce(json_type(b, '$.date') = 'VARCHAR', false) AND coalesce(((regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(json_extract_string(b, '$.date'), '%m-%d-%y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(json_extract_string(b, '$.date'), '%m/%d/%Y') IS NOT NULL) OR (regexp_full_match(json_extract_string(b, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') AND try_strptime(replace(substr(json_extract_string(b, '$.date'), 1, 16), 'T', ' '), '%Y-%m-%d %H:%M') IS NOT NULL)), false))), false) THEN 'date' WHEN NOT coalesce((json_type(b, '$.all') IS NULL OR (coalesce(json_type(b, '$.all') = 'BOOLEAN', false) OR (coalesce(json_type(b, '$.all') = 'VARCHAR', false) AND json_extract_string(b, '$.all') IN ('true', 'false')))), false) THEN 'all' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['upcoming', 'time', 'date', 'all'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/auth/verify/:userID/:euuid') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.userID') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.userID') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.userID'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'userID' WHEN NOT coalesce((coalesce(json_type(b, '$.euuid') = 'VARCHAR', false) AND length(json_extract_string(b, '$.euuid')) > 0), false) THEN 'euuid' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['userID', 'euuid'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/announcement/:announcementID' AND method = 'DELETE') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.announcement_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.announcement_id') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.announcement_id'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'announcement_id' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['announcement_id'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/schedule/events/:eventID' AND method = 'GET') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.eventID') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.eventID') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.eventID'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'eventID' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['eventID'], k))) > 0 THEN 'unknown_key' END) WHEN (route = '/api/conf/schedule/events/:eventID' AND method = 'DELETE') THEN coalesce(CASE WHEN NOT coalesce((coalesce(json_type(b, '$.eventID') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) OR (coalesce(json_type(b, '$.eventID') = 'VARCHAR', false) AND regexp_full_match(json_extract_string(b, '$.eventID'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) THEN 'eventID' END, CASE WHEN len(list_filter(json_keys(b), lambda k: NOT list_contains(['eventID'], k))) > 0 THEN 'unknown_key' END) END AS reason FROM o)
SELECT seq, route, reason IS NULL AS valid, reason FROM x
