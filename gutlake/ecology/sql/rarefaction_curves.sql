WITH draws AS (
    SELECT SampleID, floor(reads) AS own, sum(floor(reads)) OVER (PARTITION BY SampleID) AS n,
           unnest([100, 500, 1000, 5000, 10000]) AS Depth
    FROM cells
)
SELECT SampleID, Depth, n::BIGINT AS Reads,
       sum(CASE WHEN n - own < Depth THEN 1
                ELSE 1 - exp(lgamma(n - own + 1) - lgamma(n - own - Depth + 1)
                             - lgamma(n + 1) + lgamma(n - Depth + 1)) END) AS ExpectedOtus
FROM draws
WHERE Depth <= n
GROUP BY ALL
