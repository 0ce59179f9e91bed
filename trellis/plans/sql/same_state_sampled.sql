-- The US-only same-state counts over the sampled patents and the doubled edge bag.
WITH sp AS (
  SELECT * FROM patent_records
  WHERE ipatent IS NOT NULL AND CAST('0x' || substr(md5(CAST(ipatent AS VARCHAR)), 1, 8) AS BIGINT) < 214748365
), s AS (SELECT DISTINCT ipatent FROM sp),
bag AS (
  SELECT citing, cited FROM citation_edges WHERE citing IN (SELECT ipatent FROM s)
  UNION ALL
  SELECT citing, cited FROM citation_edges WHERE citing IS NOT NULL AND cited IN (SELECT ipatent FROM s)
), us AS (
  SELECT ipatent, postate AS state FROM sp WHERE country LIKE '%US%'
), pairs AS (
  SELECT d.state AS cited_state, g.state AS citing_state
  FROM bag e JOIN us d ON e.cited = d.ipatent JOIN us g ON e.citing = g.ipatent
  WHERE e.cited IS NOT NULL
)
SELECT cited_state AS state, count(*) AS total, count(*) FILTER (WHERE citing_state = cited_state) AS same,
       CAST(count(*) FILTER (WHERE citing_state = cited_state) AS DOUBLE) / count(*) * 100 AS percent
FROM pairs WHERE cited_state IS NOT NULL AND cited_state <> ''
GROUP BY cited_state
