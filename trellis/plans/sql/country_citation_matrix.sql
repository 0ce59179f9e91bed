-- Edge counts per (cited country, citing country) from the last line of each id.
WITH lk AS (
  SELECT ipatent, country FROM patent_records WHERE ipatent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ipatent ORDER BY line_no DESC) = 1
)
SELECT d.country AS cited_country, g.country AS citing_country, count(*) AS edges
FROM citation_edges e JOIN lk g ON e.citing = g.ipatent JOIN lk d ON e.cited = d.ipatent
WHERE d.country IS NOT NULL AND g.country IS NOT NULL
GROUP BY d.country, g.country
