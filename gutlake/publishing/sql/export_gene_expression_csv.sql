SELECT nullif(sampleid, '') AS SampleID, nullif(platecode, '') AS PlateCode,
       nullif(animalid, '') AS AnimalID, nullif(samplelocation, '') AS SampleLocation,
       nullif(targetgene, '') AS TargetGene, if(isnan(deltacq), NULL, deltacq) AS DeltaCq,
       nullif(uniquekey, '') AS UniqueKey
FROM geneexpression
