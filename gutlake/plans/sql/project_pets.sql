SELECT DISTINCT projectid AS ProjectID, animalid AS AnimalID FROM visits
