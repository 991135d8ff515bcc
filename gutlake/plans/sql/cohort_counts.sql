SELECT projectid AS ProjectID, animalid AS AnimalID, left(c.SampleID, -2) AS SampleID, OTU, Value
FROM all_counts c JOIN farm ON animalid = left(c.SampleID, -3)
WHERE regexp_matches(c.SampleID, '[A-Z]-[A-Z]$') AND OTU IS NOT NULL AND Value IS NOT NULL
