-- Edges whose citing end is a sampled id.
WITH s AS (
  SELECT DISTINCT ipatent FROM patent_records
  WHERE ipatent IS NOT NULL AND CAST('0x' || substr(md5(CAST(ipatent AS VARCHAR)), 1, 8) AS BIGINT) < 214748365
)
SELECT citing, cited FROM citation_edges WHERE citing IN (SELECT ipatent FROM s)
