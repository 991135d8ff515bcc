SELECT *
FROM (
    SELECT 'M', sampleid, animalid, samplelocation FROM clean_microbiome
    UNION ALL
    SELECT upper(assay[1]), sampleid, animalid, samplelocation FROM readings
) t(Assay, SampleID, AnimalID, SampleLocation)
WHERE AnimalID IN (SELECT animalid FROM farm)
