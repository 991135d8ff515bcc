"""Parsing and validation of sample IDs, whose fields are encoded by position.

A farm sample ID consists of animal, gut site, hyphen and assay: ``A123C-M``. A pet sample ID
consists of animal, a three-character visit code, ``F`` and the assay: ``D12_03F-M``. Reruns use
the suffix ``-R`` instead of ``-M``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    rlike,
    rtrim,
    startswith,
    substring,
)

# Suffix of a valid sequencing ID: site letter, hyphen, assay letter.
SEQUENCING_SUFFIX_PATTERN = r"[A-Z]-[A-Z]\z"


def is_well_formed(raw_id: Column | str) -> Column:
    return rlike(raw_id, lit(SEQUENCING_SUFFIX_PATTERN))


def is_control(raw_id: Column | str) -> Column:
    """Return whether the ID is a negative control (a blank well or a no-template control)."""
    return startswith(raw_id, lit("BLANK")) | startswith(raw_id, lit("NTC"))


def drop_last_chars(text: Column | str, count: int) -> Column:
    """Remove the last ``count`` characters of ``text``. Shorter strings become empty."""
    return substring(text, 1, length(text) - count)


def extract_sample_id(raw_id: Column | str) -> Column:
    """Strip the assay suffix from a well-formed ID, so a run and its rerun share a sample ID."""
    return drop_last_chars(raw_id, 2)


def extract_site(sample_id: Column | str) -> Column:
    return substring(sample_id, -1, 1)


def stem(raw_id: Column | str, assay_letter: str) -> Column:
    """Return the specimen ID by removing one trailing suffix for the given assay."""
    return regexp_replace(raw_id, rf"-{assay_letter}\z", "")


def sampling_of(sample_id: Column | str) -> Column:
    """Return the visit ID of a pet sample by stripping all trailing ``F`` characters."""
    return rtrim(sample_id, lit("F"))


def build_specimen_location_id(
    raw_id: Column | str, assay_letter: str, location: Column | str
) -> Column:
    """Concatenate the specimen ID and gut location with a hyphen; null if either is null."""
    return concat(stem(raw_id, assay_letter), lit("-"), location)
