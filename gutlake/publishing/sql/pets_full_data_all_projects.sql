SELECT c.projectid AS PublishedFor, s.* EXCLUDE (sequenced_animal, AnimalSampleID)
FROM pet_samples s
JOIN (SELECT DISTINCT projectid, animalid FROM visits) c
    ON c.animalid IS NOT DISTINCT FROM sequenced_animal
