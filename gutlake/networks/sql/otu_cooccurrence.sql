WITH found AS (SELECT SampleID, OTU, count(*) OVER (PARTITION BY OTU) AS n FROM cells)
SELECT a.OTU AS OtuA, b.OTU AS OtuB, count(*) AS Shared, a.n AS SamplesA, b.n AS SamplesB,
       Shared / (a.n + b.n - Shared) AS Jaccard,
       Shared * (SELECT count(DISTINCT SampleID) FROM cells) / (a.n * b.n) AS Lift
FROM found a JOIN found b ON a.SampleID = b.SampleID AND a.OTU < b.OTU
GROUP BY a.OTU, b.OTU, a.n, b.n
HAVING Shared >= 5
