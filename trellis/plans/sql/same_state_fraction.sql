-- Per cited state over all edges: same-state edges / all edges, as a 32-bit float.
WITH last_line AS (
  SELECT ipatent, postate FROM patent_records WHERE ipatent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ipatent ORDER BY line_no DESC) = 1
), lk AS (
  SELECT ipatent, coalesce(regexp_replace(postate, '^\s+|\s+$', '', 'g'), '') AS state FROM last_line
), enriched AS (
  SELECT coalesce(g.state, '') AS citing_state, coalesce(d.state, '') AS cited_state
  FROM citation_edges e LEFT JOIN lk g ON e.citing = g.ipatent LEFT JOIN lk d ON e.cited = d.ipatent
  WHERE e.citing IS NOT NULL AND e.cited IS NOT NULL
)
SELECT cited_state AS state,
       CAST(CAST(count(*) FILTER (WHERE citing_state = cited_state) AS DOUBLE) / count(*) AS FLOAT) AS fraction
FROM enriched WHERE cited_state <> '' GROUP BY cited_state
