WITH arms AS (
    SELECT p.ProjectID, Site, if(p.TreatmentNumber > 1, treatment, NULL) AS arm, g.Genus,
           count(*) AS n, avg(sqrt(coalesce(Share, 0))) AS mean,
           var_samp(sqrt(coalesce(Share, 0))) AS spread
    FROM placed p
    JOIN farm ON animalid = left(p.SampleID, -1)
    CROSS JOIN (SELECT DISTINCT Genus FROM ranks WHERE Genus IS NOT NULL) g
    LEFT JOIN genus_cells c ON c.SampleID = p.SampleID AND c.Genus = g.Genus
    WHERE p.TreatmentNumber = 1 OR p.TreatmentNumber > 1 AND treatment IS NOT NULL
    GROUP BY ALL HAVING n >= 3
),
studies AS (
    SELECT t.arm AS Treatment, Site, Genus, t.mean - c.mean AS y,
           t.spread / t.n + c.spread / c.n AS v
    FROM arms t JOIN arms c USING (ProjectID, Site, Genus)
    WHERE t.arm IS NOT NULL AND c.arm IS NULL AND v > 1e-12
),
pools AS (
    SELECT Treatment, Site, Genus,
           if(count(*) = 1, 0, greatest(0,
               (sum(y * y / v) - sum(y / v) ^ 2 / sum(1 / v) - count(*) + 1)
               / (sum(1 / v) - sum(1 / v / v) / sum(1 / v)))) AS Tau2
    FROM studies GROUP BY ALL
)
SELECT Treatment, Site, Genus, count(*) AS Studies,
       sum(y / (v + Tau2)) / sum(1 / (v + Tau2)) AS Effect,
       sqrt(1 / sum(1 / (v + Tau2))) AS StandardError, Tau2
FROM studies JOIN pools USING (Treatment, Site, Genus) GROUP BY Treatment, Site, Genus, Tau2
