WITH steps AS (
    SELECT animalid AS AnimalID, SampleID, lag(SampleID) OVER series AS PreviousSampleID,
           sampletime::BIGINT - lag(sampletime) OVER series AS TimeGap
    FROM (SELECT DISTINCT SampleID FROM cells)
    JOIN clean_visits ON animalsampleid = rtrim(SampleID, 'F')
    WHERE animalid IS NOT NULL AND sampletime IS NOT NULL
    WINDOW series AS (PARTITION BY animalid ORDER BY sampletime, SampleID)
    QUALIFY PreviousSampleID IS NOT NULL
),
otus AS (
    SELECT s.* EXCLUDE (member), OTU, max(Share) FILTER (member = s.SampleID) AS now,
           max(Share) FILTER (member = PreviousSampleID) AS earlier
    FROM (SELECT *, unnest([SampleID, PreviousSampleID]) AS member FROM steps) s
    JOIN cells c ON c.SampleID = member
    GROUP BY ALL
)
SELECT AnimalID, SampleID, PreviousSampleID, TimeGap, count(*) FILTER (earlier IS NULL) AS Gained,
       count(*) FILTER (now IS NULL) AS Lost, count(now + earlier) AS Kept,
       sum(abs(coalesce(now, 0) - coalesce(earlier, 0))) / 2 AS Distance
FROM otus
GROUP BY ALL
