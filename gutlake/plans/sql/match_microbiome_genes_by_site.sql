WITH sequenced AS (
    SELECT *, regexp_replace(sampleid, '-M$', '') || '-' || samplelocation AS key
    FROM clean_microbiome JOIN farm USING (animalid)
),
genes AS (
    SELECT *, stem || '-' || samplelocation AS key
    FROM readings JOIN farm USING (animalid) WHERE assay = 'gene'
)
SELECT m.projectid AS ProjectID, m.key AS MatchKey, m.sampleid AS MicrobiomeSampleID,
       g.sampleid AS GeneSampleID, shannon AS AlphaShannon, label AS TargetGene,
       value AS DeltaCq, uniquekey AS UniqueKey
FROM sequenced m JOIN genes g ON m.projectid = g.projectid AND m.key IS NOT DISTINCT FROM g.key
