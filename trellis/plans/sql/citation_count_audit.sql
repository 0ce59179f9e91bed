-- Patents whose recorded citation counts differ from the distinct edges in the file.
WITH rec AS (
  SELECT ipatent, cmade, creceive FROM patent_records WHERE ipatent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ipatent ORDER BY line_no DESC) = 1
), de AS (
  SELECT DISTINCT citing, cited FROM citation_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
), made AS (SELECT citing AS id, count(*) AS n FROM de GROUP BY citing),
recv AS (SELECT cited AS id, count(*) AS n FROM de GROUP BY cited),
j AS (
  SELECT rec.ipatent, rec.cmade, coalesce(m.n, 0) AS counted_made, rec.creceive, coalesce(r.n, 0) AS counted_received
  FROM rec LEFT JOIN made m ON m.id = rec.ipatent LEFT JOIN recv r ON r.id = rec.ipatent
)
SELECT * FROM j
WHERE (cmade IS NOT NULL AND cmade <> counted_made) OR (creceive IS NOT NULL AND creceive <> counted_received)
