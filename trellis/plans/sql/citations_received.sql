-- Per patent id: citation lines it makes and receives.
WITH ids AS (SELECT DISTINCT ipatent FROM patent_records WHERE ipatent IS NOT NULL),
made AS (SELECT citing AS id, count(*) AS n FROM citation_edges WHERE citing IS NOT NULL GROUP BY citing),
recv AS (SELECT cited AS id, count(*) AS n FROM citation_edges WHERE cited IS NOT NULL GROUP BY cited)
SELECT ids.ipatent, coalesce(m.n, 0) AS made, coalesce(r.n, 0) AS received
FROM ids LEFT JOIN made m ON m.id = ids.ipatent LEFT JOIN recv r ON r.id = ids.ipatent
