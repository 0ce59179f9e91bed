-- Per sampled id that cites something: its edges and its patent lines, both sorted.
WITH s AS (
  SELECT DISTINCT ipatent FROM patent_records
  WHERE ipatent IS NOT NULL AND CAST('0x' || substr(md5(CAST(ipatent AS VARCHAR)), 1, 8) AS BIGINT) < 214748365
), bags AS (
  SELECT citing AS patent, list({'citing': citing, 'cited': cited} ORDER BY citing, cited NULLS FIRST) AS edges
  FROM citation_edges WHERE citing IN (SELECT ipatent FROM s) GROUP BY citing
), lines AS (
  SELECT ipatent AS patent, list(line_no ORDER BY line_no) AS lines
  FROM patent_records WHERE ipatent IN (SELECT ipatent FROM s) GROUP BY ipatent
)
SELECT b.patent, b.edges, l.lines FROM bags b JOIN lines l ON l.patent = b.patent
