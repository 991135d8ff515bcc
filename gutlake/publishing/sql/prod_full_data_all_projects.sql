WITH in_scope AS (SELECT complete.*, projectid FROM complete JOIN farm USING (animalid))
SELECT s.* EXCLUDE (samplelocation), g.batch AS PlateCode, coalesce(g.measured, []) AS Genes,
       coalesce(s.samplelocation, g.samplelocation) AS SampleLocation, h.batch AS ResearchNumber,
       h.first_key AS UniqueKey, coalesce(h.measured, []) AS Scores, p.* EXCLUDE (ProjectID)
FROM farm_samples s
LEFT JOIN (FROM in_scope WHERE assay = 'gene') g
    ON g.stem = s.SampleID AND g.projectid = s.ProjectID
LEFT JOIN (FROM in_scope WHERE assay = 'histo') h
    ON h.stem = s.SampleID AND h.projectid = s.ProjectID
LEFT JOIN project_details p ON p.ProjectID = s.ProjectID
