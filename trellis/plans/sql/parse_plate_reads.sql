-- Likely plates of each recognizer output.
WITH reads AS (
  SELECT DISTINCT seq, payload FROM plate_reads
), js AS (
  SELECT seq, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM reads
), cands AS (
  SELECT seq, CASE WHEN json_type(j -> '$.results') = 'ARRAY' AND json_type(j -> '$.results[0]') = 'OBJECT'
                    AND json_type(j -> '$.results[0].candidates') = 'ARRAY'
               THEN j -> '$.results[0].candidates' END AS c FROM js
), cand AS (
  SELECT seq, i, c -> ('$[' || i || ']') AS x
  FROM (SELECT seq, c, unnest(range(CAST(json_array_length(c) AS BIGINT))) AS i FROM cands WHERE c IS NOT NULL)
), kept AS (
  SELECT seq, i,
         CASE WHEN json_type(x -> '$.plate') = 'VARCHAR' THEN x ->> '$.plate' END AS plate,
         CAST(x -> '$.confidence' AS DOUBLE) AS confidence
  FROM cand WHERE json_type(x -> '$.confidence') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND CAST(x -> '$.confidence' AS DOUBLE) >= 85.0
), voided AS (
  SELECT DISTINCT seq FROM kept WHERE plate IS NULL
), kept_ok AS (
  SELECT * FROM kept WHERE seq NOT IN (SELECT seq FROM voided)
), plates AS (
  SELECT r.seq, coalesce(list({'plate': k.plate, 'confidence': k.confidence} ORDER BY k.i)
                         FILTER (WHERE k.seq IS NOT NULL), []) AS plates
  FROM (SELECT DISTINCT seq FROM reads) r LEFT JOIN kept_ok k ON k.seq = r.seq GROUP BY r.seq
)
SELECT seq, plates FROM plates
