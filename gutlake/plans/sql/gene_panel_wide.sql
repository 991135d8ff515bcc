SELECT sampleid AS RawSampleID, batch AS PlateCode, animalid AS AnimalID,
       samplelocation AS SampleLocation,
       max(value) FILTER (label = 'IL10') AS IL10, max(value) FILTER (label = 'IL1B') AS IL1B,
       max(value) FILTER (label = 'MUC2') AS MUC2, max(value) FILTER (label = 'NTR 5A') AS NTR5A,
       max(value) FILTER (label = 'TJX1') AS TJX1, max(value) FILTER (label = 'ZQ11') AS ZQ11
FROM complete JOIN measurements USING (assay, sampleid)
WHERE assay = 'gene'
GROUP BY ALL
