SELECT c.SampleID, sum(reads) AS Depth, count(*) AS Observed, -sum(Share * ln(Share)) AS Shannon,
       1 - sum(Share * Share) AS Simpson,
       count(*) + count(*) FILTER (reads = 1) * (count(*) FILTER (reads = 1) - 1)
           / (2 * (count(*) FILTER (reads = 2) + 1)) AS Chao1,
       any_value(m.shannon) AS ReportedShannon
FROM cells c LEFT JOIN clean_microbiome m ON m.sampleid = c.SampleID || '-M'
GROUP BY c.SampleID
