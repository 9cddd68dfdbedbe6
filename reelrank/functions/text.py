"""Column expressions for parsing titles and genres and tokenizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The release year as it appears in raw titles, and the default for titles without one.
YEAR_PATTERN = r"\(([0-9]{4})\)"
DEFAULT_YEAR = 1970

# A token is a sequence of Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def extract_release_year(raw_title: Column | str) -> Column:
    """Extract the year from the title's first ``(dddd)``, defaulting to 1970."""
    year = F.regexp_extract(raw_title, YEAR_PATTERN, 1).try_cast("int")
    return F.coalesce(year, F.lit(DEFAULT_YEAR))


def clean_title(raw_title: Column | str) -> Column:
    """Return the right-trimmed text before the year, or the raw title if there is no such text."""
    before_year = F.rtrim(F.regexp_extract(raw_title, rf"(?s)\A(.*?){YEAR_PATTERN}", 1))
    return F.coalesce(F.nullif(before_year, F.lit("")), raw_title)


def parse_genres(raw_genres: Column | str) -> Column:
    """Lowercase and split on ``|``, preserving order, whitespace, duplicates and empty entries."""
    return F.split(F.lower(raw_genres), r"\|")


def distinct_genres(genres: Column | str) -> Column:
    """Remove duplicate and empty entries from a genre array."""
    return F.array_remove(F.array_distinct(genres), "")


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens, in order. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches. Unlike ``$``, this allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
