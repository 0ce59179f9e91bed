-- Edge counts per (cited state, citing state), both non-empty, over all edges.
WITH last_line AS (
  SELECT ipatent, postate FROM patent_records WHERE ipatent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ipatent ORDER BY line_no DESC) = 1
), lk AS (
  SELECT ipatent, coalesce(regexp_replace(postate, '^\s+|\s+$', '', 'g'), '') AS state FROM last_line
)
SELECT d.state AS cited_state, g.state AS citing_state, count(*) AS edges
FROM citation_edges e JOIN lk g ON e.citing = g.ipatent JOIN lk d ON e.cited = d.ipatent
WHERE d.state <> '' AND g.state <> ''
GROUP BY d.state, g.state
