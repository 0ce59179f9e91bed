-- Per cited state: pairs of an edge with US rows at both ends, and the same-state ones.
WITH us AS (
  SELECT ipatent, postate AS state FROM patent_records
  WHERE ipatent IS NOT NULL AND country LIKE '%US%'
), e AS (
  SELECT citing, cited FROM citation_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
), pairs AS (
  SELECT d.state AS cited_state, g.state AS citing_state
  FROM e JOIN us d ON e.cited = d.ipatent JOIN us g ON e.citing = g.ipatent
)
SELECT cited_state AS state, count(*) AS total,
       count(*) FILTER (WHERE citing_state = cited_state) AS same
FROM pairs WHERE cited_state IS NOT NULL AND cited_state <> ''
GROUP BY cited_state
