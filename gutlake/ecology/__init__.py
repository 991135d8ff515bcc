"""Composition, diversity and dissimilarity of microbial communities."""
