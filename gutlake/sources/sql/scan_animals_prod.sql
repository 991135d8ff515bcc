SELECT * FROM clean_animals t(AnimalID, Identifier, KitID, Sex, House, Pen, Panels)
