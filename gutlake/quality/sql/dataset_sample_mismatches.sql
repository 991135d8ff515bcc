WITH table_rows AS (
    SELECT 'prod' AS Kind, ProjectID, SampleID FROM farm_samples
    UNION
    SELECT 'pets', v.projectid, s.SampleID
    FROM pet_samples s JOIN visits v ON v.animalid IS NOT DISTINCT FROM s.sequenced_animal
),
matrix_columns AS (
    SELECT 'prod' AS Kind, ProjectID, SampleID FROM farm_cells
    UNION
    SELECT 'pets', ProjectID, SampleID FROM pet_cells
)
SELECT *, 'otu_matrix' AS MissingFrom FROM (FROM table_rows EXCEPT FROM matrix_columns)
UNION ALL
SELECT *, 'sample_table' FROM (FROM matrix_columns EXCEPT FROM table_rows)
