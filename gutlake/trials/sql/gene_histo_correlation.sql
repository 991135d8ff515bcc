WITH pairs AS (
    SELECT g.label AS TargetGene, h.label AS Score, g.value AS x, h.value AS y
    FROM (FROM finite_measurements WHERE assay = 'gene' AND sampleid LIKE '%-G') g
    JOIN (FROM finite_measurements WHERE assay = 'histo') h
        ON h.sampleid = left(g.sampleid, -2) || '-H'
),
ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY TargetGene, Score ORDER BY x),
           by_y AS (PARTITION BY TargetGene, Score ORDER BY y)
)
SELECT TargetGene, Score, count(*) AS Specimens,
       if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y), NULL) AS Spearman
FROM ranked
GROUP BY ALL
HAVING Specimens >= 3
