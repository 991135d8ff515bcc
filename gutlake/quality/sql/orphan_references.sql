SELECT *, count(*) AS RowCount
FROM (
    SELECT 'kits_prod', 'projectid', projectid FROM kits_prod ANTI JOIN projects USING (projectid)
    UNION ALL
    SELECT 'kits_pets', 'projectid', projectid FROM kits_pets ANTI JOIN projects USING (projectid)
    UNION ALL
    SELECT 'animals_prod', 'kitid', kitid FROM animals_prod ANTI JOIN kits_prod USING (kitid)
    UNION ALL
    SELECT 'animals_pets', 'kitid', kitid FROM animals_pets ANTI JOIN kits_pets USING (kitid)
    UNION ALL
    SELECT 'microbiome', 'animalid', animalid
    FROM microbiome ANTI JOIN animals_prod USING (animalid) ANTI JOIN animals_pets USING (animalid)
    UNION ALL
    SELECT 'histo', 'animalid', animalid FROM histo ANTI JOIN animals_prod USING (animalid)
    UNION ALL
    SELECT 'geneexpression', 'animalid', animalid
    FROM geneexpression ANTI JOIN animals_prod USING (animalid)
    UNION ALL
    SELECT 'otucount', 'otu', otu FROM otucount ANTI JOIN taxonomy USING (otu)
) t(TableName, ColumnName, MissingValue)
WHERE MissingValue IS NOT NULL
GROUP BY ALL
