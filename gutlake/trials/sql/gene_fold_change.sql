WITH arms AS (
    SELECT projectid AS ProjectID, samplelocation AS SampleLocation, label AS TargetGene,
           treatmentnumber AS TreatmentNumber, count(*) AS n, avg(value) AS mean
    FROM finite_measurements JOIN agreed USING (assay, sampleid) JOIN farm USING (animalid)
    WHERE assay = 'gene'
    GROUP BY ALL
)
SELECT ProjectID, SampleLocation, TargetGene, t.TreatmentNumber, t.n AS Treated, c.n AS Controls,
       t.mean - c.mean AS DeltaDeltaCq, pow(2, -DeltaDeltaCq) AS FoldChange
FROM arms t JOIN arms c USING (ProjectID, SampleLocation, TargetGene)
WHERE t.TreatmentNumber > 1 AND c.TreatmentNumber = 1
