-- Patents that cite themselves, with the number of such lines.
SELECT citing AS patent, count(*) AS lines FROM citation_edges
WHERE citing IS NOT NULL AND citing = cited GROUP BY citing
