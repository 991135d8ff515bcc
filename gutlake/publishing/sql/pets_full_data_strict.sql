SELECT * EXCLUDE (sequenced_animal, AnimalSampleID) FROM pet_samples WHERE ProjectID IS NOT NULL
