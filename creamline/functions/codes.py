"""Business codes of the collection network as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creamline.functions.numeric import col_of

# Source milk codes and the names shown everywhere downstream.
MILK_CODE_NAMES = {"CGM": "Cow", "BGM": "Buffalo"}
UNKNOWN_MILK = "Unknown"

# Quality minimums: a delivery below either is a quality incident.
FAT_MIN = 3.5
SNF_MIN = 8.0

# Sequence number that marks a dummy (placeholder) farmer inside a centre.
DUMMY_SEQ = "9999"

# Text that marks a sample-milk account (compared in ASCII lower case).
SAMPLE_MILK = "sample milk"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def milk_type_label(desc: Column | str) -> Column:
    """'CGM' -> Cow, 'BGM' -> Buffalo, null -> Unknown, any other code as is."""
    d = col_of(desc)
    out = F.when(d.isNull(), F.lit(UNKNOWN_MILK))
    for code, name in MILK_CODE_NAMES.items():
        out = out.when(d == code, F.lit(name))
    return out.otherwise(d)


def centre_key(plant: Column | str, centre: Column | str) -> Column:
    """Plant code + '_' + centre code; null if either part is null.

    Centre codes repeat across plants, so the pair identifies a centre.
    """
    return F.concat(col_of(plant), F.lit("_"), col_of(centre))


def is_incident(fat: Column | str = "fat", snf: Column | str = "snf",
                fat_min: float = FAT_MIN, snf_min: float = SNF_MIN) -> Column:
    """True when fat or snf is below its minimum; a null value never fails.

    The result is never null, so it can be used directly in filters and counts.
    """
    f = col_of(fat)
    s = col_of(snf)
    return F.coalesce(f < fat_min, F.lit(False)) | F.coalesce(s < snf_min, F.lit(False))


def is_real_farmer(seq: Column | str = "farmer_code_seq") -> Column:
    """Sequence present and not the dummy marker (null sequences are dropped)."""
    s = col_of(seq)
    return s.isNotNull() & (s != DUMMY_SEQ)


def is_dummy_vendor(code: Column | str = "farmer_code") -> Column:
    """Farmer id ending in the dummy marker, zero-padded ids included."""
    return F.coalesce(col_of(code).endswith(DUMMY_SEQ), F.lit(False))


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A-Z only, leaving every other character untouched."""
    return F.translate(col_of(c), _UPPER, _LOWER)


def is_sample_account(name: Column | str = "farmer_name") -> Column:
    """True for names containing 'sample milk' in any ASCII letter case."""
    return ascii_lower(name).contains(SAMPLE_MILK)


def strip_space(c: Column | str) -> Column:
    """Trim leading and trailing white space of any kind (tabs, Unicode spaces)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")
