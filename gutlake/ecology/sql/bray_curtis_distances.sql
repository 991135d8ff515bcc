WITH pairs AS (
    SELECT ProjectID, Site, a.SampleID AS SampleA, b.SampleID AS SampleB
    FROM placed a JOIN placed b USING (ProjectID, Site)
    WHERE a.SampleID < b.SampleID
),
differences AS (
    SELECT ProjectID, Site, SampleA, SampleB, OTU, sum(sign * Share) AS gap, count(*) AS holders
    FROM (SELECT *, unnest([SampleA, SampleB]) AS SampleID, unnest([1, -1]) AS sign FROM pairs)
    JOIN cells USING (SampleID)
    GROUP BY ALL
)
SELECT ProjectID, Site, SampleA, SampleB, count(*) FILTER (holders = 2) AS SharedOtus,
       sum(abs(gap)) / 2 AS Distance
FROM differences
GROUP BY ALL
