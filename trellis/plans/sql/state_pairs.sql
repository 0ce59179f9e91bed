-- Every combination of an edge with a US row for its cited end and one for its citing end.
WITH us AS (
  SELECT ipatent, postate AS state FROM patent_records
  WHERE ipatent IS NOT NULL AND country LIKE '%US%'
), e AS (
  SELECT citing, cited FROM citation_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
)
SELECT e.cited, e.citing, d.state AS cited_state, g.state AS citing_state
FROM e JOIN us d ON e.cited = d.ipatent JOIN us g ON e.citing = g.ipatent
