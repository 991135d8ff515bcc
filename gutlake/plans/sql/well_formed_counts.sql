SELECT * FROM all_counts WHERE regexp_matches(SampleID, '[A-Z]-[A-Z]$')
