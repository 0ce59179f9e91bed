-- The requested inclusive slice of each request's list.
WITH lists AS (
  SELECT store, list_key, list(value ORDER BY pos) AS vals,
         list({'plate': value, 'confidence': confidence} ORDER BY pos) AS plates
  FROM stored_lists GROUP BY store, list_key
)
SELECT r.request_id, CASE WHEN l.vals IS NULL THEN NULL ELSE
      list_slice(l.vals,
        (CASE WHEN coalesce(r.range_start, 0) >= 0 THEN coalesce(r.range_start, 0)
              ELSE greatest(len(l.vals) + coalesce(r.range_start, 0), 0) END) + 1,
        greatest(CASE WHEN coalesce(r.range_end, -1) >= 0 THEN least(coalesce(r.range_end, -1), len(l.vals) - 1)
                      ELSE len(l.vals) + coalesce(r.range_end, -1) END,
                 (CASE WHEN coalesce(r.range_start, 0) >= 0 THEN coalesce(r.range_start, 0)
                       ELSE greatest(len(l.vals) + coalesce(r.range_start, 0), 0) END) - 1) + 1) END AS values
FROM lookup_requests r LEFT JOIN lists l ON l.store = CASE r.route WHEN 'licenses-by-md5' THEN 'plates_by_digest' WHEN 'licenses-by-name' THEN 'plates_by_name'
                    WHEN 'md5-by-license' THEN 'digests_by_plate' WHEN 'name-by-license' THEN 'names_by_plate' END AND l.list_key = r.arg
