-- Citation lines with both ends present.
SELECT citing, cited FROM citation_edges WHERE citing IS NOT NULL AND cited IS NOT NULL
