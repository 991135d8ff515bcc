SELECT sampleid AS RawSampleID, projectid AS ProjectID, animaltype AS AnimalType,
       samplelocation AS SampleLocation, shannon AS AlphaShannon, count(*) OVER alike AS Peers,
       50 * (rank() OVER (alike ORDER BY shannon) - 1 + count(*) OVER (alike ORDER BY shannon))
           / Peers AS Percentile
FROM finite_microbiome JOIN farm USING (animalid) JOIN clean_projects USING (projectid)
WHERE shannon IS NOT NULL AND samplelocation IS NOT NULL AND animaltype IS NOT NULL
WINDOW alike AS (PARTITION BY animaltype, samplelocation)
