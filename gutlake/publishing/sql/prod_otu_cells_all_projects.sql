SELECT * FROM farm_cells JOIN ranks USING (OTU)
