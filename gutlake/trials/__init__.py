"""Comparisons of treatments, visits and assays within and across studies."""
