WITH kept_microbiome AS (
    SELECT * RENAME (shannon AS alphashannon, observed AS alphaobserved) FROM clean_microbiome
),
kept_histo AS (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM histo),
kept_genes AS (SELECT * REPLACE (if(isnan(deltacq), NULL, deltacq) AS deltacq) FROM geneexpression),
kept_taxonomy AS (SELECT * RENAME (Class AS tclass, "Order" AS torder) FROM ranks),
profiles AS (
    SELECT 'projects' AS TableName, (SELECT count(*) FROM projects) AS RowsRead,
           (typeof(min(COLUMNS(*))), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0',
           count(*) AS RowsKept
    FROM clean_projects
    UNION ALL BY NAME
    SELECT 'kits_prod' AS TableName, (SELECT count(*) FROM kits_prod) AS RowsRead,
           (typeof(min(COLUMNS(*))), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0',
           count(*) AS RowsKept
    FROM clean_kits
    UNION ALL BY NAME
    SELECT 'kits_pets' AS TableName, (SELECT count(*) FROM kits_pets) AS RowsRead,
           (typeof(min(COLUMNS(*))), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0',
           count(*) AS RowsKept
    FROM clean_pet_kits
    UNION ALL BY NAME
    SELECT 'animals_prod' AS TableName, (SELECT count(*) FROM animals_prod) AS RowsRead,
           (typeof(min(COLUMNS(*))), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0',
           count(*) AS RowsKept
    FROM clean_animals
    UNION ALL BY NAME
    SELECT 'animals_pets' AS TableName, (SELECT count(*) FROM animals_pets) AS RowsRead,
           (typeof(min(COLUMNS(*))), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0',
           count(*) AS RowsKept
    FROM clean_visits
    UNION ALL BY NAME
    SELECT 'microbiome' AS TableName, (SELECT count(*) FROM microbiome) AS RowsRead,
           (typeof(min(COLUMNS(*))), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0',
           count(*) AS RowsKept
    FROM kept_microbiome
    UNION ALL BY NAME
    SELECT 'histo' AS TableName, (SELECT count(*) FROM histo) AS RowsRead,
           (typeof(min(COLUMNS(*))), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0',
           count(*) AS RowsKept
    FROM kept_histo
    UNION ALL BY NAME
    SELECT 'geneexpression' AS TableName, (SELECT count(*) FROM geneexpression) AS RowsRead,
           (typeof(min(COLUMNS(*))), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0',
           count(*) AS RowsKept
    FROM kept_genes
    UNION ALL BY NAME
    SELECT 'otucount' AS TableName, (SELECT count(*) FROM otucount) AS RowsRead,
           (typeof(min(COLUMNS(*))), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0',
           count(*) AS RowsKept
    FROM all_counts
    UNION ALL BY NAME
    SELECT 'taxonomy' AS TableName, (SELECT count(*) FROM taxonomy) AS RowsRead,
           (typeof(min(COLUMNS(*))), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))) AS '\0',
           count(*) AS RowsKept
    FROM kept_taxonomy
)
SELECT TableName, lower(name) AS SourceColumn,
       CASE profile[1] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END
           AS DataType,
       RowsRead, RowsKept, RowsKept - profile[2] AS NullValues, profile[3] AS DistinctValues
FROM (
    UNPIVOT profiles ON COLUMNS(* EXCLUDE (TableName, RowsRead, RowsKept))
    INTO NAME name VALUE profile
)
