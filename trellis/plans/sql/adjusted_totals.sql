-- Per key: the sum over valid lines of value + addend (0 on a miss), 64-bit.
WITH kv AS (
  SELECT line_no, file_name, line,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS k,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) ELSE '' END AS v
  FROM kv_lines
), valid AS (
  SELECT line_no, k, CAST(TRY_CAST(v AS HUGEINT) AS INTEGER) AS v FROM kv
  WHERE regexp_full_match(v, '[+-]?[0-9]+')
    AND TRY_CAST(v AS HUGEINT) BETWEEN -2147483648 AND 2147483647
), lk_fields AS (
  SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM kv_cache
), lk_parsed AS (
  SELECT line_no, regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS k,
         CASE WHEN len(f) >= 2 THEN regexp_replace(f[2], '^\s+|\s+$', '', 'g') END AS a
  FROM lk_fields
), lk AS (
  SELECT k, CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                 THEN CAST(TRY_CAST(a AS HUGEINT) AS INTEGER) END AS addend
  FROM lk_parsed
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_no DESC) = 1
)
SELECT v.k, CAST(sum(CAST(v.v AS BIGINT) + coalesce(lk.addend, 0)) AS BIGINT) AS total
FROM valid v LEFT JOIN lk ON v.k = lk.k GROUP BY v.k
