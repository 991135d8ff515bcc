SELECT * EXCLUDE (sequenced_animal) FROM pet_samples
