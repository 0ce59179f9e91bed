-- Each stored list as arrays in head-first order.
SELECT store, list_key, list(value ORDER BY pos) AS values, list(confidence ORDER BY pos) AS confidences,
       CAST(count(*) AS INTEGER) AS size FROM stored_lists GROUP BY store, list_key
