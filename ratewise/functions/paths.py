"""File name expressions for the image store and download targets.

A stored image is named ``<asin><suffix>``.  The suffix is everything from
the last dot of the name, provided that dot is not the first character;
otherwise the name has no suffix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUFFIX = r"(?s)^.+(\.[^.]*)$"


def last_segment(path: Column) -> Column:
    """The part of a path or URL after its last '/'."""
    return F.regexp_extract(path, r"(?s)[^/]*$", 0)


def suffix_of(name: Column) -> Column:
    """From the last '.' on, or '' when the only dot is the first character or there is none."""
    return F.regexp_extract(name, _SUFFIX, 1)


def stem_of(name: Column) -> Column:
    """The name without its suffix."""
    return name.substr(F.lit(1), F.length(name) - F.length(suffix_of(name)))


def image_columns(path: Column) -> dict[str, Column]:
    """file_name, stem and suffix of an image store path."""
    name = last_segment(path)
    return {"file_name": name, "stem": stem_of(name), "suffix": suffix_of(name)}
