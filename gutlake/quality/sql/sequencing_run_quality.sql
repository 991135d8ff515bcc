WITH depths AS (
    SELECT sampleid, runid, coalesce(sum(reads), 0) AS depth, count(reads) AS richness
    FROM clean_microbiome LEFT JOIN sequencing_cells USING (sampleid)
    WHERE runid IS NOT NULL
    GROUP BY ALL
)
SELECT runid AS RunID, count(*) AS Samples, count(*) FILTER (depth = 0) AS WithoutReads,
       count(*) FILTER (depth < 1000) AS LowDepth, median(depth) AS MedianDepth,
       avg(richness) AS MeanOtus, MedianDepth < (SELECT median(depth) / 2 FROM depths) AS Suspect
FROM depths
GROUP BY runid
