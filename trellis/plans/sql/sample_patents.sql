-- Patent lines of ids in the 5% MD5 hash sample.
SELECT line_no, ipatent, country, postate, gyear FROM patent_records
WHERE ipatent IS NOT NULL AND CAST('0x' || substr(md5(CAST(ipatent AS VARCHAR)), 1, 8) AS BIGINT) < 214748365
