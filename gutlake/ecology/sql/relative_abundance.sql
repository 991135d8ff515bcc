SELECT SampleID, OTU, reads AS Value, Share,
       ln(reads) - avg(ln(reads)) OVER (PARTITION BY SampleID) AS LogRatio
FROM cells
