SELECT projectid AS ProjectID, animalsampleid AS AnimalSampleID, animalid AS AnimalID, SampleID,
       OTU, avg(c.Value) AS Value
FROM kept_counts c JOIN visits ON animalsampleid = rtrim(SampleID, 'F')
GROUP BY ALL
