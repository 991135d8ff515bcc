WITH found AS (
    SELECT split_part(uniquekey, '_', 1) AS RunID, otu, avg(value) AS reads
    FROM otucount
    WHERE sampleid = 'A1C-M' AND strpos(uniquekey, '_') > 1 AND otu IS NOT NULL AND isfinite(value)
    GROUP BY ALL HAVING reads > 0
),
runs AS (
    SELECT RunID, lag(RunID) OVER (ORDER BY RunID) AS PreviousRunID, sum(reads) AS Depth,
           count(*) AS Otus
    FROM found GROUP BY RunID
),
grid AS (
    SELECT runs.*, coalesce(reads, 0) / Depth AS share, lag(share) OVER by_run AS previous,
           first(share) OVER by_run AS earliest, avg(share) OVER (PARTITION BY otu) AS mean
    FROM runs CROSS JOIN (SELECT DISTINCT otu FROM found) LEFT JOIN found USING (RunID, otu)
    WINDOW by_run AS (PARTITION BY otu ORDER BY RunID)
),
distances AS (
    SELECT RunID, PreviousRunID, Depth, Otus, sum(abs(share - previous)) / 2 AS FromPrevious,
           sum(abs(share - earliest)) / 2 AS FromFirst, sum(abs(share - mean)) / 2 AS FromMean
    FROM grid GROUP BY ALL
)
SELECT *, FromMean > avg(FromMean) OVER () + 3 * stddev_pop(FromMean) OVER () + 1e-9 AS Drifted
FROM distances
