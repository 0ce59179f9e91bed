-- Patent lines whose country contains US, case-sensitive.
SELECT line_no, ipatent, country, postate AS state FROM patent_records
WHERE ipatent IS NOT NULL AND country LIKE '%US%'
