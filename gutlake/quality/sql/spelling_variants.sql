WITH typed AS (
    SELECT 'projects' AS TableName, animaltype, geneticline, client, country FROM projects
    UNION ALL BY NAME SELECT 'kits_prod' AS TableName, treatment, farm FROM kits_prod
    UNION ALL BY NAME SELECT 'kits_pets' AS TableName, groupingvar, value FROM kits_pets
    UNION ALL BY NAME SELECT 'animals_prod' AS TableName, sex, house FROM animals_prod
    UNION ALL BY NAME SELECT 'animals_pets' AS TableName, breed, species, sex FROM animals_pets
    UNION ALL BY NAME SELECT 'microbiome' AS TableName, samplelocation FROM microbiome
    UNION ALL BY NAME SELECT 'histo' AS TableName, score, samplelocation FROM histo
    UNION ALL BY NAME SELECT 'taxonomy' AS TableName, genus FROM taxonomy
    UNION ALL BY NAME
    SELECT 'geneexpression' AS TableName, targetgene, samplelocation FROM geneexpression
),
spellings AS (
    SELECT TableName, ColumnName, Spelling, count(*) AS RowCount
    FROM (UNPIVOT typed ON COLUMNS(* EXCLUDE TableName) INTO NAME ColumnName VALUE Spelling)
    GROUP BY ALL
)
SELECT *, first(Spelling) OVER (category ORDER BY RowCount DESC, Spelling) AS Preferred
FROM spellings
WINDOW category AS (
    PARTITION BY TableName, ColumnName, lower(regexp_replace(Spelling, '\s', '', 'g'))
)
QUALIFY count(*) OVER category > 1
