WITH found AS (
    SELECT DISTINCT sampleid, otu, sampleid LIKE 'BLANK%' OR sampleid LIKE 'NTC%' AS control
    FROM otucount
    WHERE otu IS NOT NULL AND isfinite(value) AND value > 0
),
contaminants AS (
    SELECT otu, count(*) FILTER (control) AS in_controls, count(*) - in_controls AS in_samples
    FROM found
    GROUP BY otu
    HAVING in_controls >= 2
       AND in_controls * (SELECT count(DISTINCT sampleid) FROM found WHERE NOT control)
         > in_samples * (SELECT count(DISTINCT sampleid) FROM found WHERE control)
)
SELECT SampleID, OTU, reads AS Value, reads / sum(reads) OVER (PARTITION BY SampleID) AS Share,
       1 - sum(cells.Share) OVER (PARTITION BY SampleID) AS RemovedShare
FROM cells ANTI JOIN contaminants USING (otu)
