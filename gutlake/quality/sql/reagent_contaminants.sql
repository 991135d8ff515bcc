WITH found AS (
    SELECT DISTINCT sampleid, otu, sampleid LIKE 'BLANK%' OR sampleid LIKE 'NTC%' AS control
    FROM otucount
    WHERE otu IS NOT NULL AND isfinite(value) AND value > 0
),
tallies AS (
    SELECT otu AS OTU, count(*) FILTER (control) AS InControls,
           (SELECT count(DISTINCT sampleid) FROM found WHERE control) AS Controls,
           count(*) FILTER (NOT control) AS InSamples,
           (SELECT count(DISTINCT sampleid) FROM found WHERE NOT control) AS Samples
    FROM found
    GROUP BY otu
)
SELECT *, InControls >= 2 AND InControls * Samples > InSamples * Controls AS Contaminant
FROM tallies
WHERE InControls > 0
