WITH in_scope AS (SELECT assay, stem, projectid FROM complete JOIN farm USING (animalid)),
published AS (
    SELECT 'prod_full_data_all_projects' AS TableName, s.ProjectID, SampleID, 29 AS ColumnCount
    FROM farm_samples s
    LEFT JOIN in_scope g ON g.assay = 'gene' AND g.stem = SampleID AND g.projectid = s.ProjectID
    LEFT JOIN in_scope h ON h.assay = 'histo' AND h.stem = SampleID AND h.projectid = s.ProjectID
    UNION ALL
    SELECT 'pets_full_data_all_projects', c.projectid, SampleID, 24
    FROM pet_samples
    JOIN (SELECT DISTINCT projectid, animalid FROM visits) c
        ON c.animalid IS NOT DISTINCT FROM sequenced_animal
    UNION ALL SELECT 'prod_otu_cells_all_projects', ProjectID, SampleID, 12 FROM farm_cells
    UNION ALL SELECT 'pets_otu_cells_all_projects', ProjectID, SampleID, 12 FROM pet_cells
)
SELECT TableName, ProjectID, count(*) AS RowCount, count(DISTINCT SampleID) AS Samples, ColumnCount
FROM published GROUP BY ALL
