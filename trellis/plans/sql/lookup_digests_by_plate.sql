-- Digests-by-plate requests answered from the stored lists.
WITH lists AS (
  SELECT store, list_key, list(value ORDER BY pos) AS vals,
         list({'plate': value, 'confidence': confidence} ORDER BY pos) AS plates
  FROM stored_lists GROUP BY store, list_key
)
SELECT r.request_id, r.arg, l.vals AS digests FROM lookup_requests r
LEFT JOIN lists l ON l.store = 'digests_by_plate' AND l.list_key = r.arg WHERE r.route = 'md5-by-license'
