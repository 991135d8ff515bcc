WITH genera AS (
    SELECT ProjectID, Site, Genus, sum(Share) / any_value(n) AS MeanShare, count(*) AS FoundIn
    FROM genus_cells
    JOIN (SELECT *, count(*) OVER (PARTITION BY ProjectID, Site) AS n FROM placed) USING (SampleID)
    WHERE Genus IS NOT NULL
    GROUP BY ALL
)
SELECT ProjectID, Site,
       row_number() OVER (PARTITION BY ProjectID, Site
                          ORDER BY round(MeanShare, 12) DESC, Genus)::INT
           AS Position,
       Genus, MeanShare, FoundIn
FROM genera
QUALIFY Position <= 10
