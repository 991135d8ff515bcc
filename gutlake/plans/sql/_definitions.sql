-- The definitions that all cross-check statements share.
WITH
-- A repeated key keeps its smallest row. NaN is null, and in finite_ tables so is infinity.
clean_projects AS (SELECT DISTINCT ON (projectid) * FROM projects ORDER BY ALL NULLS FIRST),
clean_kits AS (SELECT DISTINCT ON (kitid) * FROM kits_prod ORDER BY ALL NULLS FIRST),
clean_pet_kits AS (SELECT DISTINCT ON (kitid) * FROM kits_pets ORDER BY ALL NULLS FIRST),
clean_animals AS (SELECT DISTINCT ON (animalid) * FROM animals_prod ORDER BY ALL NULLS FIRST),
clean_visits AS (
    SELECT DISTINCT ON (animalsampleid) * REPLACE (if(isnan(ageyears), NULL, ageyears) AS ageyears)
    FROM animals_pets ORDER BY ALL NULLS FIRST
),
clean_microbiome AS (
    SELECT DISTINCT ON (sampleid) sampleid, animalid, runid, samplelocation,
           if(isnan(alphashannon), NULL, alphashannon) AS shannon,
           if(isnan(alphaobserved), NULL, alphaobserved) AS observed
    FROM microbiome ORDER BY ALL NULLS FIRST
),
finite_microbiome AS (
    SELECT DISTINCT ON (sampleid) sampleid, animalid, runid, samplelocation,
           if(isfinite(alphashannon), alphashannon, NULL) AS shannon,
           if(isfinite(alphaobserved), alphaobserved, NULL) AS observed
    FROM microbiome ORDER BY ALL NULLS FIRST
),
ranks AS (
    SELECT otu AS OTU, kingdom AS Kingdom, phylum AS Phylum, tclass AS Class, torder AS "Order",
           family AS Family, genus AS Genus, species AS Species
    FROM (SELECT DISTINCT ON (otu) * FROM taxonomy ORDER BY ALL NULLS FIRST)
),
project_details AS (
    SELECT projectid AS ProjectID, animaltype AS AnimalType, geneticline AS GeneticLine,
           client AS Client, externalclient AS ExternalClient, country AS Country,
           samplingdate AS SamplingDate
    FROM clean_projects
),

-- The farm animals and the pet visits that have a project.
farm AS (SELECT * FROM clean_animals JOIN clean_kits USING (kitid) WHERE projectid IS NOT NULL),
visits AS (
    SELECT * FROM clean_visits JOIN clean_pet_kits USING (kitid) WHERE projectid IS NOT NULL
),

-- Gene and tissue readings, and what each sample's rows agree on.
readings AS (
    SELECT 'gene' AS assay, sampleid, regexp_replace(sampleid, '-G$', '') AS stem, animalid,
           samplelocation, platecode AS batch, targetgene AS label,
           if(isnan(deltacq), NULL, deltacq) AS value, uniquekey
    FROM geneexpression
    UNION ALL
    SELECT 'histo', sampleid, regexp_replace(sampleid, '-H$', ''), animalid,
           samplelocation, researchnumber, score, if(isnan(value), NULL, value), uniquekey
    FROM histo
),
agreed AS (
    SELECT assay, sampleid, stem, count(*) AS row_count, min(uniquekey) AS first_key,
           any_value(animalid ORDER BY uniquekey, animalid) AS animalid,
           any_value(samplelocation ORDER BY uniquekey, samplelocation) AS samplelocation,
           any_value(batch ORDER BY uniquekey, batch) AS batch
    FROM readings WHERE sampleid IS NOT NULL GROUP BY assay, sampleid, stem
),
measurements AS (
    SELECT assay, sampleid, label, first(value ORDER BY uniquekey, value) AS value
    FROM readings WHERE label IS NOT NULL AND value IS NOT NULL GROUP BY assay, sampleid, label
),
finite_measurements AS (
    SELECT assay, sampleid, label, first(value ORDER BY uniquekey, value) AS value
    FROM readings WHERE label IS NOT NULL AND isfinite(value) GROUP BY assay, sampleid, label
),
complete AS (
    SELECT agreed.*, list({'label': label, 'value': value} ORDER BY label) AS measured
    FROM agreed JOIN measurements USING (assay, sampleid)
    WHERE animalid IS NOT NULL AND samplelocation IS NOT NULL AND batch IS NOT NULL
    GROUP BY ALL
),

-- The rows of the sample tables before they are scoped or given their measurements.
farm_samples AS (
    SELECT regexp_replace(sampleid, '-M$', '') AS SampleID, animalid AS AnimalID,
           identifier AS Identifier, kitid AS KitID, sex AS Sex, house AS House, pen AS Pen,
           panels AS Panels, projectid AS ProjectID, treatment AS Treatment,
           treatmentnumber AS TreatmentNumber, age AS Age, farm.farm AS Farm,
           farmlocation AS FarmLocation, runid AS RunID, shannon AS AlphaShannon,
           observed AS AlphaObserved, samplelocation
    FROM clean_microbiome JOIN farm USING (animalid)
),
pet_samples AS (
    SELECT m.animalid AS sequenced_animal, v.animalsampleid AS AnimalSampleID,
           regexp_replace(m.sampleid, '-M$', '') AS SampleID, v.kitid AS KitID, v.name AS Name,
           v.locationcity AS LocationCity, v.breed AS Breed, v.species AS Species,
           v.ageyears AS AgeYears, v.sampletime AS SampleTime, v.sex AS Sex,
           k.projectid AS ProjectID, k.groupingvar AS GroupingVariable, k.value AS Value,
           m.runid AS RunID, m.samplelocation AS SampleLocation, m.shannon AS AlphaShannon,
           m.observed AS AlphaObserved, coalesce(v.animalid, m.animalid) AS AnimalID,
           p.* EXCLUDE (ProjectID)
    FROM clean_microbiome m
    JOIN clean_visits v ON v.animalsampleid = rtrim(regexp_replace(m.sampleid, '-M$', ''), 'F')
    LEFT JOIN clean_pet_kits k ON k.kitid = v.kitid
    LEFT JOIN project_details p ON p.ProjectID = k.projectid
),

-- The counts that are published.
all_counts AS (
    SELECT sampleid AS SampleID, otu AS OTU, if(isnan(value), NULL, value) AS Value,
           uniquekey AS UniqueKey
    FROM otucount
),
kept_counts AS (
    SELECT SampleID AS raw_id, left(SampleID, -2) AS SampleID, left(SampleID, -3) AS farm_animal,
           left(SampleID, -6) AS pet, OTU, Value
    FROM all_counts
    WHERE regexp_matches(SampleID, '[A-Z]-[A-Z]$') AND Value IS NOT NULL
      AND OTU IN (SELECT otu FROM taxonomy)
),
farm_cells AS (
    SELECT projectid AS ProjectID, SampleID, OTU, avg(Value) AS Value, count(*) AS Readings
    FROM kept_counts JOIN farm ON animalid = farm_animal GROUP BY ALL
),
pet_cells AS (
    SELECT projectid AS ProjectID, SampleID, OTU, avg(Value) AS Value, count(*) AS Readings
    FROM kept_counts JOIN (SELECT DISTINCT projectid, animalid FROM visits) ON animalid = pet
    GROUP BY ALL
),

-- The abundances that are analysed: per sequencing, and per sample with reruns merged.
sequencing_cells AS (
    SELECT sampleid, otu, avg(value) AS reads
    FROM otucount WHERE otu IS NOT NULL AND isfinite(value) GROUP BY ALL HAVING reads > 0
),
cells AS (
    SELECT *, reads / sum(reads) OVER (PARTITION BY SampleID) AS Share
    FROM (
        SELECT left(sampleid, -2) AS SampleID, otu AS OTU, avg(value) AS reads
        FROM otucount
        WHERE regexp_matches(otucount.sampleid, '[A-Z]-[A-Z]$') AND otu IS NOT NULL
          AND isfinite(value)
        GROUP BY 1, 2 HAVING reads > 0
    )
),
genus_cells AS (
    SELECT SampleID, Genus, sum(reads) / sum(sum(reads)) OVER (PARTITION BY SampleID) AS Share
    FROM cells LEFT JOIN ranks USING (OTU) GROUP BY SampleID, Genus
),
placed AS (
    SELECT SampleID, projectid AS ProjectID, right(SampleID, 1) AS Site,
           treatmentnumber AS TreatmentNumber
    FROM (SELECT DISTINCT SampleID FROM cells) JOIN farm ON animalid = left(SampleID, -1)
)
