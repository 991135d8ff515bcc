SELECT sampleid AS SampleID, platecode AS PlateCode, animalid AS AnimalID,
       samplelocation AS SampleLocation, targetgene AS TargetGene,
       if(isnan(deltacq), NULL, deltacq) AS DeltaCq, uniquekey AS UniqueKey
FROM geneexpression
