WITH without_nan AS (
    SELECT 'projects' AS TableName, projectid AS KeyValue, to_json(t) AS record FROM projects t
    UNION ALL
    SELECT 'kits_prod', kitid, to_json(t) FROM kits_prod t
    UNION ALL
    SELECT 'kits_pets', kitid, to_json(t) FROM kits_pets t
    UNION ALL
    SELECT 'animals_prod', animalid, to_json(t) FROM animals_prod t
    UNION ALL
    SELECT 'animals_pets', animalsampleid, to_json(t)
    FROM (SELECT * REPLACE (if(isnan(ageyears), NULL, ageyears) AS ageyears) FROM animals_pets) t
    UNION ALL
    SELECT 'microbiome', sampleid, to_json(t)
    FROM (SELECT * REPLACE (if(isnan(alphashannon), NULL, alphashannon) AS alphashannon,
                            if(isnan(alphaobserved), NULL, alphaobserved) AS alphaobserved)
          FROM microbiome) t
    UNION ALL
    SELECT 'histo', uniquekey, to_json(t)
    FROM (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM histo) t
    UNION ALL
    SELECT 'geneexpression', uniquekey, to_json(t)
    FROM (SELECT * REPLACE (if(isnan(deltacq), NULL, deltacq) AS deltacq) FROM geneexpression) t
    UNION ALL
    SELECT 'otucount', uniquekey, to_json(t)
    FROM (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM otucount) t
    UNION ALL
    SELECT 'taxonomy', otu, to_json(t) FROM taxonomy t
),
fields AS (
    SELECT *, unnest(json_keys(record)) AS name, generate_subscripts(json_keys(record), 1) AS place
    FROM (
        FROM without_nan
        WHERE KeyValue IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY TableName, KeyValue) > 1
    )
),
per_column AS (
    SELECT TableName, KeyValue, name, place, count(*) AS RowCount,
           count(DISTINCT record) AS Versions,
           count(DISTINCT json_extract(record, name)) AS variants
    FROM fields
    GROUP BY ALL
)
SELECT TableName, KeyValue, RowCount, Versions,
       coalesce(string_agg(name, ',' ORDER BY place) FILTER (variants > 1), '') AS Conflicts
FROM per_column
GROUP BY ALL
