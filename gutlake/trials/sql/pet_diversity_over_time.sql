WITH diversity AS (
    SELECT rtrim(regexp_replace(sampleid, '-M$', ''), 'F') AS animalsampleid, avg(shannon) AS mean
    FROM finite_microbiome
    WHERE shannon IS NOT NULL
    GROUP BY ALL
),
finite_visits AS (
    SELECT DISTINCT ON (animalsampleid)
           * REPLACE (if(isfinite(ageyears), ageyears, NULL) AS ageyears)
    FROM animals_pets ORDER BY ALL NULLS FIRST
),
changes AS (
    SELECT *, mean - first(mean) OVER series AS change
    FROM finite_visits JOIN clean_pet_kits USING (kitid) JOIN diversity USING (animalsampleid)
    WHERE projectid IS NOT NULL AND animalid IS NOT NULL AND sampletime IS NOT NULL
    WINDOW series AS (PARTITION BY projectid, animalid ORDER BY sampletime, animalsampleid)
)
SELECT projectid AS ProjectID, groupingvar AS GroupingVariable, value AS Value,
       sampletime AS SampleTime, count(*) AS Samplings, avg(mean) AS MeanShannon,
       avg(change) AS MeanChange
FROM changes
GROUP BY ALL
