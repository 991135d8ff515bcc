-- The normal tail is 1 - erf, with erf summed from its everywhere convergent series.
WITH arms AS (
    SELECT ProjectID, Site, TreatmentNumber FROM placed GROUP BY ALL HAVING count(*) >= 3
),
compared AS (
    SELECT t.*, p.SampleID, p.TreatmentNumber > 1 AS treated
    FROM arms t
    JOIN arms c ON (c.ProjectID, c.Site, c.TreatmentNumber) = (t.ProjectID, t.Site, 1)
    JOIN placed p ON p.ProjectID = t.ProjectID AND p.Site = t.Site
    WHERE t.TreatmentNumber > 1 AND p.TreatmentNumber IN (1, t.TreatmentNumber)
),
tested AS (
    SELECT DISTINCT ProjectID, Site, TreatmentNumber, Genus
    FROM compared JOIN genus_cells USING (SampleID)
    WHERE Genus IS NOT NULL
),
zero_filled AS (
    SELECT ProjectID, Site, TreatmentNumber, Genus, treated, round(coalesce(Share, 0), 12) AS share
    FROM compared
    JOIN tested USING (ProjectID, Site, TreatmentNumber)
    LEFT JOIN genus_cells USING (SampleID, Genus)
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY ProjectID, Site, TreatmentNumber, Genus, share) AS ties,
           rank() OVER (PARTITION BY ProjectID, Site, TreatmentNumber, Genus ORDER BY share) AS low
    FROM zero_filled
),
statistics AS (
    SELECT ProjectID, Site, TreatmentNumber, Genus, count(*) AS n, count(*) FILTER (treated) AS m,
           sum(low + (ties - 1) / 2) FILTER (treated) - m * (m + 1) / 2 AS U,
           m * (n - m) / 12 * (n + 1 - sum(ties * ties - 1) / (n * (n - 1))) AS variance,
           if(variance > 0, least(abs(U - m * (n - m) / 2) / sqrt(2 * variance), 7), 0) AS x
    FROM ranked
    GROUP BY ProjectID, Site, TreatmentNumber, Genus
),
tests AS (
    SELECT ProjectID, Site, TreatmentNumber, Genus, U,
           if(x = 0, 1, 1 - list_sum(
               [exp((2 * k + 1) * ln(x) - x * x - lgamma(k + 1.5)) FOR k IN range(150)]
           )) AS PValue
    FROM statistics
),
scaled AS (
    SELECT *, PValue * count(*) OVER family / row_number() OVER (family ORDER BY PValue) AS step
    FROM tests
    WINDOW family AS (PARTITION BY ProjectID, Site, TreatmentNumber)
)
SELECT * EXCLUDE (step),
       min(step) OVER (PARTITION BY ProjectID, Site, TreatmentNumber ORDER BY PValue DESC) AS QValue
FROM scaled
