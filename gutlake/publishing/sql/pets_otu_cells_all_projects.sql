SELECT * FROM pet_cells JOIN ranks USING (OTU)
