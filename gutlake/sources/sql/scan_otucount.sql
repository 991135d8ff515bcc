SELECT * FROM all_counts
