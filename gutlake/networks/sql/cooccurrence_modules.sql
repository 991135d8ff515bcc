WITH RECURSIVE found AS (SELECT SampleID, OTU, count(*) OVER (PARTITION BY OTU) AS n FROM cells),
links AS MATERIALIZED (
    SELECT a.OTU, b.OTU AS other
    FROM found a JOIN found b ON a.SampleID = b.SampleID AND a.OTU != b.OTU
    GROUP BY a.OTU, b.OTU, a.n, b.n
    HAVING count(*) >= 5 AND 10 * count(*) >= a.n + b.n - count(*)
       AND count(*) * (SELECT count(DISTINCT SampleID) FROM cells) >= 3 * a.n * b.n
),
reached AS (
    SELECT OTU, OTU AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (OTU) WHERE origin < other
)
SELECT OTU, Degree, Module, count(*) OVER (PARTITION BY Module) AS ModuleSize
FROM (SELECT OTU, count(*) AS Degree FROM links GROUP BY OTU)
JOIN (SELECT OTU, min(origin) AS Module FROM reached GROUP BY OTU) USING (OTU)
