-- The US-only percentage next to the all-edges fraction, per state in either.
WITH us AS (
  SELECT ipatent, postate AS state FROM patent_records
  WHERE ipatent IS NOT NULL AND country LIKE '%US%'
), e AS (
  SELECT citing, cited FROM citation_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
), pct AS (
  SELECT d.state AS state,
         CAST(count(*) FILTER (WHERE g.state = d.state) AS DOUBLE) / count(*) * 100 AS percent_us
  FROM e JOIN us d ON e.cited = d.ipatent JOIN us g ON e.citing = g.ipatent
  WHERE d.state IS NOT NULL AND d.state <> '' GROUP BY d.state
), last_line AS (
  SELECT ipatent, postate FROM patent_records WHERE ipatent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ipatent ORDER BY line_no DESC) = 1
), lk AS (
  SELECT ipatent, coalesce(regexp_replace(postate, '^\s+|\s+$', '', 'g'), '') AS state FROM last_line
), enriched AS (
  SELECT coalesce(g.state, '') AS citing_state, coalesce(d.state, '') AS cited_state
  FROM e LEFT JOIN lk g ON e.citing = g.ipatent LEFT JOIN lk d ON e.cited = d.ipatent
), frac AS (
  SELECT cited_state AS state,
         CAST(CAST(count(*) FILTER (WHERE citing_state = cited_state) AS DOUBLE) / count(*) AS FLOAT) AS fraction_all
  FROM enriched WHERE cited_state <> '' GROUP BY cited_state
)
SELECT coalesce(p.state, f.state) AS state, p.percent_us, f.fraction_all
FROM pct p FULL OUTER JOIN frac f ON p.state = f.state
