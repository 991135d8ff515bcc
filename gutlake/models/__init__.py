"""Models that are fitted on all samples and then applied to each sample."""
