WITH links AS (
    SELECT OTU, unnest(['phylum', 'class', 'order', 'family', 'genus', 'species']) AS TaxonRank,
           unnest([Phylum, Class, "Order", Family, Genus, Species]) AS Taxon,
           unnest([Kingdom, Phylum, Class, "Order", Family, Genus]) AS Parent,
           (SELECT sum(value) FROM otucount c
            WHERE c.otu = ranks.OTU AND isfinite(value) AND value > 0) AS found
    FROM ranks
)
SELECT TaxonRank, Taxon, Parent, count(*) AS Otus, coalesce(sum(found), 0) AS Reads,
       count(*) OVER (PARTITION BY TaxonRank, Taxon) AS Parents
FROM links
WHERE Taxon IS NOT NULL AND Parent IS NOT NULL
GROUP BY TaxonRank, Taxon, Parent
QUALIFY Parents > 1
