WITH named AS (
    SELECT SampleID, reads, unnest(range(1, 8)) AS depth,
           [coalesce(name, '')
            FOR name IN [Kingdom, Phylum, Class, "Order", Family, Genus, Species]]
               AS names
    FROM cells JOIN ranks USING (OTU)
),
taxa AS (
    SELECT SampleID,
           ['kingdom', 'phylum', 'class', 'order', 'family', 'genus', 'species'][depth]
               AS TaxonRank,
           array_to_string(names[:depth], ';') AS Lineage, count(*) AS Otus, sum(reads) AS Total
    FROM named
    GROUP BY ALL
)
SELECT *, Total / sum(Total) OVER (PARTITION BY SampleID, TaxonRank) AS Share FROM taxa
