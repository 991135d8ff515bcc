WITH judged AS (
    SELECT assay AS Assay, sampleid AS RawSampleID,
           CASE
               WHEN NOT EXISTS (
                   FROM measurements m WHERE m.assay = a.assay AND m.sampleid = a.sampleid
               ) THEN 'no_measurement'
               WHEN animalid IS NULL OR samplelocation IS NULL OR batch IS NULL
                   THEN 'missing_attribute'
               WHEN f.projectid IS NULL THEN 'no_project'
               WHEN NOT EXISTS (
                   FROM farm_samples s WHERE s.ProjectID = f.projectid AND s.SampleID = a.stem
               ) THEN 'not_sequenced'
           END AS Reason,
           row_count AS RowCount
    FROM agreed a LEFT JOIN farm f USING (animalid)
)
SELECT * FROM judged WHERE Reason IS NOT NULL
