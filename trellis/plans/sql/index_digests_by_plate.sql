-- Plate to the digests it was seen in, latest first arrival first.
WITH msgs AS (
  SELECT DISTINCT seq, filename, md5(content) AS digest, octet_length(content) AS size, sent_at,
         CASE WHEN hex(content[1:3]) = 'FFD8FF' THEN 'JPEG'
              WHEN hex(content[1:8]) = '89504E470D0A1A0A' THEN 'PNG'
              WHEN hex(content[1:6]) IN ('474946383761', '474946383961') THEN 'GIF' END AS format,
         (strpos(filename, '.') > 0 AND regexp_extract(filename, '[^.]*$') IN ('txt', 'pdf', 'png', 'jpg', 'jpeg', 'gif')) AS accepted
  FROM photo_uploads
), accepted AS (
  SELECT seq, filename, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(strip_accents(filename), '[^\x00-\x7F]', '', 'g'), '/', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x1F ]+|[\t\n\x0B\f\r\x1C-\x1F ]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', '_', 'g'), '[^A-Za-z0-9_.\-]', '', 'g'), '^[._]+|[._]+$', '', 'g') AS name, digest, format, size FROM msgs WHERE accepted
), reads AS (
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
), sightings AS (
  SELECT a.seq, a.name, a.digest, CAST(k.rn AS INTEGER) AS pos, k.plate, k.confidence
  FROM accepted a JOIN (SELECT seq, plate, confidence, row_number() OVER (PARTITION BY seq ORDER BY i) - 1 AS rn FROM kept_ok) k
    ON k.seq = a.seq
), pushes AS (
  SELECT 'plates_by_digest' AS store, digest AS list_key, plate AS value, confidence, seq, pos FROM sightings
  UNION ALL SELECT 'plates_by_name', name, plate, confidence, seq, pos FROM sightings
  UNION ALL SELECT 'digests_by_plate', plate, digest, CAST(NULL AS DOUBLE), seq, pos FROM sightings
  UNION ALL SELECT 'names_by_plate', plate, name, CAST(NULL AS DOUBLE), seq, pos FROM sightings
), firsts AS (
  SELECT * FROM pushes
  QUALIFY row_number() OVER (PARTITION BY store, list_key, value, confidence ORDER BY seq, pos) = 1
)
SELECT list_key AS plate, list(value ORDER BY seq DESC, pos DESC) AS digests
FROM firsts WHERE store = 'digests_by_plate' GROUP BY list_key
