WITH dated AS (
    SELECT projectid, client AS Client,
           nullif(year(CASE
               WHEN regexp_full_match(samplingdate, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')
               THEN try_strptime(samplingdate, ['%Y-%m-%d', '%d/%m/%Y'])
           END), 0)::INT AS SamplingYear
    FROM clean_projects
),
kept_by AS (SELECT projectid, animalid FROM farm UNION SELECT projectid, animalid FROM visits)
SELECT ['year', 'client', NULL, 'all'][1 + grouping(Client, SamplingYear)] AS Level, Client,
       SamplingYear, count(DISTINCT projectid) AS Projects, count(DISTINCT animalid) AS Animals,
       count(DISTINCT sampleid) AS Samples
FROM clean_microbiome JOIN kept_by USING (animalid) JOIN dated USING (projectid)
GROUP BY ROLLUP (Client, SamplingYear)
