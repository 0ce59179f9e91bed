-- Citation lines with a missing or unknown end (header lines excluded).
WITH ids AS (SELECT DISTINCT ipatent FROM patent_records WHERE ipatent IS NOT NULL),
f AS (
  SELECT e.citing, e.cited,
         (e.citing IS NULL OR e.citing NOT IN (SELECT ipatent FROM ids)) AS bad_citing,
         (e.cited IS NULL OR e.cited NOT IN (SELECT ipatent FROM ids)) AS bad_cited
  FROM citation_edges e WHERE e.citing IS NOT NULL OR e.cited IS NOT NULL
)
SELECT citing, cited,
       CASE WHEN bad_citing AND bad_cited THEN 'both' WHEN bad_citing THEN 'citing' ELSE 'cited' END AS missing
FROM f WHERE bad_citing OR bad_cited
