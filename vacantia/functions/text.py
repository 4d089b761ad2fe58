"""Column functions for trimming, cleaning and splitting text. All use the Unicode definition of whitespace."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.expressions import ColumnOrName

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Character class fragments for use inside square brackets in a regular expression.
SPACE = r"\p{IsWhite_Space}"
WORD = r"\p{L}\p{N}_"
# Listed explicitly so Java matches them against a bit set. Negated ranges are up to 50 times slower.
ASCII_ALPHANUMERIC = string.ascii_letters + string.digits
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Null placeholders found in exported tag lists.
_MISSING_TAGS = "nan|none|<na>"


def trim(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace. Spark's built-in ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def trim_or_default(text: ColumnOrName, default: str | None = None) -> Column:
    """Return the trimmed text, or ``default`` if it is null or blank."""
    value = F.nullif(trim(text), F.lit(""))
    return value if default is None else F.coalesce(value, F.lit(default))


def join_fields(*fields: ColumnOrName) -> Column:
    """Concatenate fields with single spaces. A null field is treated as empty and keeps its separator."""
    return F.concat_ws(" ", *map(or_empty, fields))


def first_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the first match or null. ``regexp_extract`` returns an empty string, on which a cast is slow to fail."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 0), 0)


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with one space, skipping runs that are already a single space."""
    return F.regexp_replace(text, f"{SPACE}(?:{SPACE}+|(?<! ))", " ")


def _replace_tags_with_spaces(
    text: ColumnOrName, tag_pattern: str, skip_pattern: str
) -> Column:
    """Replace each ``tag_pattern`` match with a space. ``skip_pattern`` is consumed whole, not retried at every ``<``.

    Most texts contain no markup, which a byte search detects much faster than the regex would.
    """
    text = or_empty(text)
    up_to_next_tag = rf"\G((?:[^<]++|{skip_pattern})*+){tag_pattern}"
    return F.when(
        text.contains("<"), F.regexp_replace(text, up_to_next_tag, "$1 ")
    ).otherwise(text)


def strip_tags(text: ColumnOrName) -> Column:
    """Replace each single-line tag with a space. Null becomes an empty string."""
    return _replace_tags_with_spaces(text, r"<[^>\n]*+>", r"<[^>\n]*+(?!>)")


def strip_markup(text: ColumnOrName) -> Column:
    """Strip tags and normalize whitespace to produce readable text."""
    return F.trim(collapse_whitespace(strip_tags(text)))


def clean_text(text: ColumnOrName) -> Column:
    """Normalize text for search: strip tags and URLs, and keep only the ASCII characters used in skill names.

    Most word separators are already a single space and are not rewritten.
    """
    without_tags = _replace_tags_with_spaces(text, "<[^>]++>", r"<(?=>)|<[^>]*+\z")
    without_urls = F.regexp_replace(without_tags, f"https?://[^{SPACE}]+", " ")
    separator = f"[^{ASCII_ALPHANUMERIC}+#./-]"
    return F.trim(
        F.regexp_replace(without_urls, f"{separator}(?:{separator}+|(?<! ))", " ")
    )


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every run of cased letters, so ``full_time`` becomes ``Full_Time``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each run.
    """
    spaced = F.regexp_replace(text, f"[{_CASED}]+", " $0")
    return F.regexp_replace(F.initcap(spaced), f" (?=[{_CASED}])", "")


def fold_case(text: ColumnOrName) -> Column:
    """Lowercase text with a one-to-one character mapping, so offsets still match the original.

    ``lower`` alone would expand a dotted I to two characters and map a sigma to either of two letters.
    """
    return F.replace(
        F.lower(F.replace(text, F.lit("İ"), F.lit("i"))), F.lit("ς"), F.lit("σ")
    )


def split_list(text: ColumnOrName, separators: str = "|") -> Column:
    """Split a delimited string into trimmed, non-blank entries. Null becomes an empty array."""
    entry_pattern = f"[^{separators}{SPACE}](?:[^{separators}]*[^{separators}{SPACE}])?"
    return F.regexp_extract_all(or_empty(text), F.lit(entry_pattern), 0)


def tag_list(tags: ColumnOrName) -> Column:
    """Parse a ``|``-delimited skill list, keeping duplicates and dropping blanks and null placeholders."""
    missing_pattern = rf"(?i:{_MISSING_TAGS})[{SPACE}]*+(?:\||\z)"
    entry_pattern = rf"\|[{SPACE}]*+(?!{missing_pattern})([^|]*[^|{SPACE}])"
    return F.regexp_extract_all(
        F.concat(F.lit("|"), or_empty(tags)), F.lit(entry_pattern), 1
    )


def serial_id(prefix: str, number: ColumnOrName) -> Column:
    """Build an ID from ``prefix`` and ``number``, zero-padded to six digits and never truncated."""
    return F.concat(F.lit(prefix), F.format_string("%06d", number))
