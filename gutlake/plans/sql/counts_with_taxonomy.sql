SELECT * FROM all_counts JOIN ranks USING (OTU)
