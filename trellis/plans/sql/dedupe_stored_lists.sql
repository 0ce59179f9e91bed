-- Stored lists without repeated values, the copy nearest the head kept.
WITH kept AS (
  SELECT store, list_key, value, confidence, min(pos) AS pos FROM stored_lists GROUP BY store, list_key, value, confidence
)
SELECT store, list_key, CAST(row_number() OVER (PARTITION BY store, list_key ORDER BY pos) - 1 AS INTEGER) AS pos, value, confidence FROM kept
