SELECT *
FROM clean_microbiome t(SampleID, AnimalID, RunID, SampleLocation, AlphaShannon, AlphaObserved)
