-- The JSON reply of each lookup route.
WITH lists AS (
  SELECT store, list_key, list(value ORDER BY pos) AS vals,
         list({'plate': value, 'confidence': confidence} ORDER BY pos) AS plates
  FROM stored_lists GROUP BY store, list_key
)
SELECT r.request_id, CASE r.route
    WHEN 'licenses-by-md5' THEN json_object('md5', r.arg, 'licenses', to_json(l.plates))
    WHEN 'licenses-by-name' THEN json_object('filename', r.arg, 'licenses', to_json(l.plates))
    WHEN 'md5-by-license' THEN json_object('license', r.arg, 'md5s', to_json(l.vals))
    WHEN 'name-by-license' THEN json_object('license', r.arg, 'filenames', to_json(l.vals)) END::VARCHAR AS body
FROM lookup_requests r LEFT JOIN lists l ON l.store = CASE r.route WHEN 'licenses-by-md5' THEN 'plates_by_digest' WHEN 'licenses-by-name' THEN 'plates_by_name'
                    WHEN 'md5-by-license' THEN 'digests_by_plate' WHEN 'name-by-license' THEN 'names_by_plate' END AND l.list_key = r.arg
