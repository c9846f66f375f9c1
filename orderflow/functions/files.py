"""Trading dates taken from delivered file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first 20YYMMDD in a name; year, month and day may be split by - or _.
FILE_DATE_PATTERN = r"(20\d{2})[-_]?(\d{2})[-_]?(\d{2})"


def file_date_from_name(path: Column) -> Column:
    """DATE parsed from the first 20YYMMDD in the file name, NULL if none or invalid.

    Only the last path segment is searched, so a dated folder cannot leak a
    date into an undated file.
    """
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    year = F.regexp_extract(name, FILE_DATE_PATTERN, 1)
    month = F.regexp_extract(name, FILE_DATE_PATTERN, 2)
    day = F.regexp_extract(name, FILE_DATE_PATTERN, 3)
    text = F.concat_ws("-", year, month, day)
    return F.when(year != "", F.try_to_date(text, "yyyy-MM-dd"))
