-- Messages whose raw name has an allowed extension, with the safe name and digest.
WITH msgs AS (
  SELECT DISTINCT seq, filename, md5(content) AS digest, octet_length(content) AS size, sent_at,
         CASE WHEN hex(content[1:3]) = 'FFD8FF' THEN 'JPEG'
              WHEN hex(content[1:8]) = '89504E470D0A1A0A' THEN 'PNG'
              WHEN hex(content[1:6]) IN ('474946383761', '474946383961') THEN 'GIF' END AS format,
         (strpos(filename, '.') > 0 AND regexp_extract(filename, '[^.]*$') IN ('txt', 'pdf', 'png', 'jpg', 'jpeg', 'gif')) AS accepted
  FROM photo_uploads
), accepted AS (
  SELECT seq, filename, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(strip_accents(filename), '[^\x00-\x7F]', '', 'g'), '/', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x1F ]+|[\t\n\x0B\f\r\x1C-\x1F ]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', '_', 'g'), '[^A-Za-z0-9_.\-]', '', 'g'), '^[._]+|[._]+$', '', 'g') AS name, digest, format, size FROM msgs WHERE accepted
)
SELECT seq, filename, name, digest FROM accepted
