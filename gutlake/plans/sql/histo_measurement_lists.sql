SELECT sampleid AS RawSampleID, a.animalid AS AnimalID, a.samplelocation AS SampleLocation,
       a.batch AS ResearchNumber, first_key AS UniqueKey,
       list({'label': label, 'value': value}
            ORDER BY r.uniquekey, label NULLS FIRST, value NULLS FIRST) AS Readings
FROM agreed a JOIN readings r USING (assay, sampleid)
WHERE assay = 'histo'
GROUP BY ALL
