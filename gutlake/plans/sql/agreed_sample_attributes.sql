SELECT assay AS Assay, sampleid AS RawSampleID, batch AS Batch, animalid AS AnimalID,
       samplelocation AS SampleLocation
FROM agreed
