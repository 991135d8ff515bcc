SELECT *
FROM clean_animals a(AnimalID, Identifier, KitID, Sex, House, Pen, Panels)
LEFT JOIN clean_kits k(KitID, ProjectID, Age, Treatment, TreatmentNumber, Farm, FarmLocation)
    USING (KitID)
