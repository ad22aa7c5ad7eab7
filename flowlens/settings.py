"""Defaults shared by every job: the focal territory, period columns and text rules.

Every value here is a default argument, never a hard-wired constant: callers pass
their own focal code, periods, separator or network rules.
"""

from __future__ import annotations

# Territory against which flows are netted.
DEFAULT_FOCAL = "JS7"

# Census decades, as period column names, in time order.
PERIODS = ("p1960", "p1970", "p1980", "p1990", "p2000")
DEFAULT_PERIOD = "p2000"

# Text written in a period column when the census has no figure.
MISSING_MARK = ".."

# Separator between addresses in a site's social-link list (space, two slashes, space).
LINK_SEPARATOR = " // "

# Network labelling rules, applied in this order; the first substring found wins.
NETWORK_RULES = (
    ("twitter", "Twitter"),
    ("instagram", "Instagram"),
    ("facebook", "Facebook"),
    ("youtube", "Youtube"),
)

# Field values a CSV read treats as missing, besides the empty field.
NULL_TOKENS = ("NA", "N/A", "NaN", "NULL", "null")

# Tukey's box-plot rule: fences lie this many interquartile ranges beyond the box.
WHISKER_IQR = 1.5

# The three raw tables of the study, by file stem.
RAW_TABLES = ("site_register", "site_sections", "migration_stock")
