"""Networks of OTUs, samples and projects."""
