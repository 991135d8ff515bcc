SELECT assay AS Assay, label AS Label, replace(label, ' ', '') AS ColumnName,
       count(*) AS RowCount, count(value) AS Readings,
       count(DISTINCT sampleid) FILTER (value IS NOT NULL) AS Samples,
       count(*) OVER (PARTITION BY translate(
           replace(label, ' ', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
       )) - 1 AS Clashes
FROM readings
WHERE label IS NOT NULL
GROUP BY assay, label
