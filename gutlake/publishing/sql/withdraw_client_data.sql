WITH gone_projects AS (
    SELECT projectid FROM projects WHERE client = (
        SELECT client FROM projects WHERE client IS NOT NULL
        GROUP BY client ORDER BY count(DISTINCT projectid) DESC, client LIMIT 1
    )
),
gone_kits AS (SELECT kitid FROM kits_prod WHERE projectid IN (FROM gone_projects)),
gone_pet_kits AS (SELECT kitid FROM kits_pets WHERE projectid IN (FROM gone_projects)),
gone_animals AS (SELECT animalid AS id FROM animals_prod WHERE kitid IN (FROM gone_kits)),
gone_visits AS (SELECT animalsampleid AS id FROM animals_pets WHERE kitid IN (FROM gone_pet_kits)),
letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals),
sample_rows AS (
    SELECT 'microbiome' AS name, sampleid, animalid FROM microbiome
    UNION ALL SELECT 'histo', sampleid, animalid FROM histo
    UNION ALL SELECT 'geneexpression', sampleid, animalid FROM geneexpression
    UNION ALL SELECT 'otucount', sampleid, NULL FROM otucount
),
leaving AS (
    SELECT 'projects' AS TableName, projectid AS KeyValue
    FROM projects WHERE projectid IN (FROM gone_projects)
    UNION ALL SELECT 'kits_prod', kitid FROM kits_prod WHERE kitid IN (FROM gone_kits)
    UNION ALL SELECT 'kits_pets', kitid FROM kits_pets WHERE kitid IN (FROM gone_pet_kits)
    UNION ALL SELECT 'animals_prod', animalid FROM animals_prod WHERE animalid IN (FROM gone_animals)
    UNION ALL
    SELECT 'animals_pets', animalsampleid FROM animals_pets
    WHERE animalsampleid IN (FROM gone_visits)
    UNION ALL
    SELECT name, sampleid FROM sample_rows, letters
    WHERE sampleid IS NULL AND animalid IN (FROM gone_animals)
       OR translate(nullif(regexp_replace(sampleid, '[^0-9]*$', ''), ''), capitals, lower(capitals))
          IN (
              SELECT translate(id, capitals, lower(capitals))
              FROM (FROM gone_animals UNION FROM gone_visits), letters
          )
)
SELECT TableName, KeyValue, count(*) AS RowCount FROM leaving GROUP BY ALL
