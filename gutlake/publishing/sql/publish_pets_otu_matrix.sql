WITH own AS (FROM pet_cells WHERE ProjectID = 'P000002'),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT SampleID) FROM own)) AS SampleID
    FROM ranks SEMI JOIN own USING (OTU)
)
SELECT OTU, SampleID, coalesce(Value, 0) AS Value, grid.* EXCLUDE (OTU, SampleID)
FROM grid LEFT JOIN own USING (OTU, SampleID)
