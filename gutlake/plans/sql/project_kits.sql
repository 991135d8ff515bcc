SELECT 'prod' AS Kind, projectid AS ProjectID, kitid AS KitID
FROM clean_kits WHERE projectid IS NOT NULL
UNION ALL
SELECT 'pets', projectid, kitid FROM clean_pet_kits WHERE projectid IS NOT NULL
