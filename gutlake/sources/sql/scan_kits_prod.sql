SELECT kitid AS KitID, projectid AS ProjectID, treatment AS Treatment,
       treatmentnumber AS TreatmentNumber, age AS Age, farm AS Farm, farmlocation AS FarmLocation
FROM clean_kits
