SELECT Kind, ProjectID,
       row_number() OVER (PARTITION BY Kind, ProjectID ORDER BY KitID, MemberID)::INT AS Position,
       KitID, MemberID, AnimalID
FROM (
    SELECT 'prod', projectid, kitid, animalid, animalid FROM farm
    UNION ALL
    SELECT 'pets', projectid, kitid, animalsampleid, animalid FROM visits
) t(Kind, ProjectID, KitID, MemberID, AnimalID)
