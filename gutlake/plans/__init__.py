"""Lazy query plans for the laboratory's datasets: cohorts, assays, sample tables and abundances."""
