-- The ten patents receiving the most citation lines, ties to the lower id.
WITH rec AS (
  SELECT ipatent, country, postate, gyear FROM patent_records WHERE ipatent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ipatent ORDER BY line_no DESC) = 1
), recv AS (
  SELECT cited AS ipatent, count(*) AS received FROM citation_edges WHERE cited IS NOT NULL GROUP BY cited
)
SELECT CAST(row_number() OVER (ORDER BY v.received DESC, v.ipatent) AS INTEGER) AS rank, v.ipatent, v.received,
       r.country, r.postate AS state, r.gyear
FROM recv v JOIN rec r ON r.ipatent = v.ipatent
ORDER BY v.received DESC, v.ipatent LIMIT 10
