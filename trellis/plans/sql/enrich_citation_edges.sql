-- Each edge with the trimmed last-line state of both ends, empty when unknown.
WITH last_line AS (
  SELECT ipatent, postate FROM patent_records WHERE ipatent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ipatent ORDER BY line_no DESC) = 1
), lk AS (
  SELECT ipatent, coalesce(regexp_replace(postate, '^\s+|\s+$', '', 'g'), '') AS state FROM last_line
)
SELECT e.citing, coalesce(g.state, '') AS citing_state, e.cited, coalesce(d.state, '') AS cited_state
FROM citation_edges e LEFT JOIN lk g ON e.citing = g.ipatent LEFT JOIN lk d ON e.cited = d.ipatent
WHERE e.citing IS NOT NULL AND e.cited IS NOT NULL
