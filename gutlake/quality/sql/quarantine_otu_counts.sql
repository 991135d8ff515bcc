WITH judged AS (
    SELECT SampleID AS RawSampleID, OTU, Value, UniqueKey,
           CASE
               WHEN NOT regexp_matches(SampleID, '[A-Z]-[A-Z]$') THEN 'bad_id'
               WHEN NOT EXISTS (FROM clean_animals WHERE animalid = left(SampleID, -3))
                   AND NOT EXISTS (FROM clean_visits WHERE animalid = left(SampleID, -6))
                   THEN 'unknown_animal'
               WHEN NOT EXISTS (FROM farm WHERE animalid = left(SampleID, -3))
                   AND NOT EXISTS (FROM visits WHERE animalid = left(SampleID, -6))
                   THEN 'no_project'
               WHEN NOT EXISTS (FROM taxonomy t WHERE t.otu = c.OTU) THEN 'unknown_otu'
               WHEN Value IS NULL THEN 'no_value'
           END AS Reason
    FROM all_counts c
)
SELECT * FROM judged WHERE Reason IS NOT NULL
