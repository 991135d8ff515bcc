SELECT projectid AS ProjectID, treatmentnumber AS TreatmentNumber, samplelocation AS SampleLocation,
       label AS Score, count(*) AS Samples, count(*) FILTER (value > 0) AS AboveZero,
       avg(value) AS MeanValue, median(value) AS MedianValue, max(value) AS MaxValue
FROM finite_measurements JOIN agreed USING (assay, sampleid) JOIN farm USING (animalid)
WHERE assay = 'histo'
GROUP BY ALL
