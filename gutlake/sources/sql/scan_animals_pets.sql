SELECT * FROM clean_visits t(
    AnimalSampleID, AnimalID, KitID, Name, LocationCity, Breed, Species, AgeYears, SampleTime, Sex
)
