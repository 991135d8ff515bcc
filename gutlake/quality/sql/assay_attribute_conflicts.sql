WITH pooled AS (
    SELECT regexp_replace(sampleid, '-M$', '') AS stem, animalid, samplelocation FROM microbiome
    UNION ALL
    SELECT stem, animalid, samplelocation FROM readings
),
claims AS (
    SELECT stem, Attribute, claim, count(*) AS n
    FROM (UNPIVOT pooled ON animalid, samplelocation INTO NAME Attribute VALUE claim)
    WHERE stem IS NOT NULL
    GROUP BY ALL
)
SELECT stem AS SampleID, Attribute, count(*) AS Versions, sum(n)::BIGINT AS RowCount,
       first(claim ORDER BY n DESC, claim) AS Commonest, max(n) AS CommonestRows
FROM claims
GROUP BY ALL
HAVING Versions > 1
