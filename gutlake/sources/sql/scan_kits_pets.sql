SELECT * FROM clean_pet_kits t(KitID, ProjectID, GroupingVariable, Value)
