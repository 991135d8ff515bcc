WITH expressed AS (
    SELECT s.SampleID, right(s.SampleID, 1) AS Site, label AS TargetGene, value
    FROM (SELECT DISTINCT SampleID FROM cells) s
    JOIN finite_measurements m ON m.sampleid = s.SampleID || '-G' AND assay = 'gene'
),
common AS (
    SELECT Site, TargetGene, Genus, count(*) AS FoundIn
    FROM expressed JOIN genus_cells USING (SampleID)
    WHERE Genus IS NOT NULL
    GROUP BY ALL
    HAVING FoundIn >= 5
),
zero_filled AS (
    SELECT Site, TargetGene, Genus, FoundIn, value AS y, coalesce(Share, 0) AS x
    FROM expressed
    JOIN common USING (Site, TargetGene)
    LEFT JOIN genus_cells USING (SampleID, Genus)
)
SELECT Site, TargetGene, Genus, count(*) AS Samples, FoundIn,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS Pearson
FROM zero_filled
GROUP BY ALL
