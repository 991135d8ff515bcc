WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.projectid, b.projectid AS other, animalid
    FROM visits a JOIN visits b USING (animalid)
    WHERE a.projectid != b.projectid
),
reached AS (
    SELECT projectid AS origin, projectid FROM clean_pet_kits WHERE projectid IS NOT NULL
    UNION
    SELECT origin, other FROM reached JOIN links USING (projectid)
)
SELECT origin AS ProjectID,
       (SELECT count(DISTINCT animalid) FROM links WHERE links.projectid = origin) AS SharedPets,
       min(reached.projectid) AS GroupID, count(*) AS GroupSize,
       count(DISTINCT client) AS GroupClients
FROM reached LEFT JOIN clean_projects USING (projectid)
GROUP BY origin
