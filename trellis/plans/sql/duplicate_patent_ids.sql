-- Ids on two or more patent lines, with the number of distinct field combinations.
SELECT ipatent, count(*) AS rows,
       count(DISTINCT (gyear, gdate, appyear, country, postate, assignee, asscode, claims, nclass, cat, subcat,
                       cmade, creceive, ratiocit, general, original, fwdaplag, bckgtlag, selfctub, selfctlb,
                       secdupbd, secdlwbd)) AS variants,
       max(line_no) AS last_line_no
FROM patent_records WHERE ipatent IS NOT NULL GROUP BY ipatent HAVING count(*) >= 2
