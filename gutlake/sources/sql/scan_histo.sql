SELECT sampleid AS SampleID, score AS Score, animalid AS AnimalID, samplelocation AS SampleLocation,
       researchnumber AS ResearchNumber, if(isnan(value), NULL, value) AS Value,
       uniquekey AS UniqueKey
FROM histo
