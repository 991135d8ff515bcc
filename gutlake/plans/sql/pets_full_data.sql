SELECT * EXCLUDE (sequenced_animal, AnimalSampleID)
FROM pet_samples
WHERE EXISTS (FROM visits v WHERE v.animalid IS NOT DISTINCT FROM sequenced_animal)
