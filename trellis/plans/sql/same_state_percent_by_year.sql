-- The same-state percentage per (grant year of the cited patent, cited state).
WITH us AS (
  SELECT ipatent, postate AS state, gyear FROM patent_records
  WHERE ipatent IS NOT NULL AND country LIKE '%US%'
), e AS (
  SELECT citing, cited FROM citation_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
), pairs AS (
  SELECT d.gyear, d.state AS cited_state, g.state AS citing_state
  FROM e JOIN us d ON e.cited = d.ipatent JOIN us g ON e.citing = g.ipatent
)
SELECT gyear, cited_state AS state, count(*) AS total,
       count(*) FILTER (WHERE citing_state = cited_state) AS same,
       CAST(count(*) FILTER (WHERE citing_state = cited_state) AS DOUBLE) / count(*) * 100 AS percent
FROM pairs WHERE cited_state IS NOT NULL AND cited_state <> '' AND gyear IS NOT NULL
GROUP BY gyear, cited_state
