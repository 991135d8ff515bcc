SELECT projectid AS ProjectID, animalid AS AnimalID, identifier AS Identifier, kitid AS KitID,
       sex AS Sex, house AS House, pen AS Pen, panels AS Panels
FROM farm
