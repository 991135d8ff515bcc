SELECT sampleid AS RawSampleID, a.batch AS PlateCode, a.animalid AS AnimalID,
       a.samplelocation AS SampleLocation, label AS TargetGene, value AS DeltaCq,
       uniquekey AS UniqueKey,
       a.batch IS DISTINCT FROM r.batch OR a.animalid IS DISTINCT FROM r.animalid
           OR a.samplelocation IS DISTINCT FROM r.samplelocation AS Changed
FROM readings r JOIN agreed a USING (assay, sampleid)
WHERE assay = 'gene'
