WITH matrices AS (
    SELECT 'prod' AS Kind, ProjectID, list_sort(list(DISTINCT SampleID)) AS samples
    FROM farm_cells GROUP BY ProjectID
    UNION ALL
    SELECT 'pets', ProjectID, list_sort(list(DISTINCT SampleID)) FROM pet_cells GROUP BY ProjectID
),
definitions AS (
    SELECT *, unnest(range(1, len(samples) + 9))::INT AS Position,
           unnest(['OTU'] || samples
                  || ['Kingdom', 'Phylum', 'Class', 'Order', 'Family', 'Genus', 'Species'])
               AS ColumnName
    FROM matrices
)
SELECT Kind, ProjectID,
       if(regexp_full_match(ProjectID, '\w+'), ProjectID || '_otu_count', NULL) AS TableName,
       Position, ColumnName,
       if(Position BETWEEN 2 AND len(samples) + 1, 'double', 'string') AS DataType
FROM definitions
