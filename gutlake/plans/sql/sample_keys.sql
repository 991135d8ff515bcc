SELECT sampleid AS RawSampleID, regexp_replace(sampleid, '-M$', '') AS Specimen,
       Specimen || '-' || samplelocation AS MatchKey, rtrim(Specimen, 'F') AS PetVisit,
       if(regexp_matches(sampleid, '[A-Z]-[A-Z]$'), left(sampleid, -2), NULL) AS MatrixColumn,
       left(MatrixColumn, -1) AS FarmAnimal, left(MatrixColumn, -4) AS Pet
FROM clean_microbiome
