SELECT projectid AS ProjectID, treatmentnumber AS TreatmentNumber, age AS Age,
       samplelocation AS SampleLocation, count(*) AS Samples, count(DISTINCT animalid) AS Animals,
       avg(shannon) AS MeanShannon, median(shannon) AS MedianShannon,
       stddev_samp(shannon) AS SdShannon, avg(observed) AS MeanObserved
FROM finite_microbiome JOIN farm USING (animalid)
GROUP BY ALL
