WITH typed AS (
    SELECT *, count(*) OVER (PARTITION BY AnimalType, Site) AS Samples
    FROM placed JOIN project_details USING (ProjectID)
    WHERE AnimalType IS NOT NULL
)
SELECT AnimalType, Site, OTU, Samples, count(*) AS FoundIn, count(DISTINCT ProjectID) AS Projects,
       sum(Share) / Samples AS MeanShare
FROM typed JOIN cells USING (SampleID)
GROUP BY AnimalType, Site, OTU, Samples
HAVING 4 * FoundIn >= Samples
