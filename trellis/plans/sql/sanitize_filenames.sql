-- The safe stored name of every distinct raw file name.
SELECT filename, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(strip_accents(filename), '[^\x00-\x7F]', '', 'g'), '/', ' ', 'g'), '^[\t\n\x0B\f\r\x1C-\x1F ]+|[\t\n\x0B\f\r\x1C-\x1F ]+$', '', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', '_', 'g'), '[^A-Za-z0-9_.\-]', '', 'g'), '^[._]+|[._]+$', '', 'g') AS name FROM (SELECT DISTINCT filename FROM photo_uploads)
