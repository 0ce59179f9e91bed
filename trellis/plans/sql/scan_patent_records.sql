-- Patent lines that carry an id.
SELECT * FROM patent_records WHERE ipatent IS NOT NULL
