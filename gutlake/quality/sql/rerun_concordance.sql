WITH shares AS (
    SELECT left(sampleid, -2) AS specimen, right(sampleid, 2) AS suffix, otu, reads,
           reads / sum(reads) OVER (PARTITION BY sampleid) AS share
    FROM sequencing_cells
)
SELECT specimen AS SampleID, count(m.reads + r.reads) AS Shared,
       count(*) FILTER (r.reads IS NULL) AS OnlyFirst,
       count(*) FILTER (m.reads IS NULL) AS OnlyRerun, sum(r.reads) / sum(m.reads) AS DepthRatio,
       sum(abs(coalesce(m.share, 0) - coalesce(r.share, 0))) / 2 AS Distance
FROM (FROM shares WHERE suffix = '-M') m
FULL JOIN (FROM shares WHERE suffix = '-R') r USING (specimen, otu)
GROUP BY specimen
HAVING count(m.reads) > 0 AND count(r.reads) > 0
