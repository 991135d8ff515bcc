SELECT ProjectID, count(DISTINCT OTU) AS Otus, count(DISTINCT SampleID) AS Samples,
       count(*) FILTER (Value != 0) AS NonZeroCells, sum(Value) AS Total
FROM farm_cells
GROUP BY ProjectID
