"""String expressions with the exact semantics the reports rely on.

* Trimming removes every leading and trailing character from U+0000 to U+0020, which
  includes tabs, newlines and carriage returns but not the no-break space. Spark's
  ``trim`` only strips the space character, so a regular expression is used.
* Lengths are counted in UTF-16 code units: an emoji outside the Basic Multilingual
  Plane counts 2, an accented or CJK letter 1.
* Tokens are the distinct pieces of the lowercased text split at runs of the six
  white-space characters U+0009..U+000D and U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020: what the trim removes and what a blank body consists of.
_LOW_CHARS = r"[\x00-\x20]"
# The six characters that separate tokens: tab, line feed, vertical tab, form feed,
# carriage return and space.
TOKEN_SEPARATORS = r"[\t\n\x0B\f\r ]+"


def jvm_trim(c: Column) -> Column:
    """Strip leading and trailing characters U+0000..U+0020."""
    return F.regexp_replace(c, rf"^{_LOW_CHARS}+|{_LOW_CHARS}+$", "")


def is_blank_free(c: Column) -> Column:
    """True when the string holds at least one character above U+0020."""
    return c.rlike(rf"[^\x00-\x20]")


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as a BIGINT."""
    return F.shiftright(F.octet_length(F.encode(c, "UTF-16BE")), 1).cast("bigint")


def lowercase(c: Column) -> Column:
    """Locale-independent Unicode lowercase mapping (Spark's ``lower``)."""
    return F.lower(c)


def pieces(text: Column) -> Column:
    """Non-empty pieces of ``text`` split at white-space runs, case kept, repeats kept."""
    return F.filter(F.split(text, TOKEN_SEPARATORS), lambda t: t != "")


def post_text(title: Column, selftext: Column) -> Column:
    """The matched text of a post: title, one space, body."""
    return F.concat(title, F.lit(" "), selftext)


def token_set(title: Column, selftext: Column) -> Column:
    """Distinct lowercase tokens of a post, as an array (an empty piece may be included).

    Splitting text that starts with white space yields one empty piece; callers that
    explode the array drop it with a plain filter, which stays in generated code.
    """
    return F.array_distinct(F.split(lowercase(post_text(title, selftext)), TOKEN_SEPARATORS))


def token_count(title: Column, selftext: Column) -> Column:
    """Number of distinct non-empty tokens of a post."""
    tokens = token_set(title, selftext)
    return F.size(tokens) - F.array_contains(tokens, "").cast("int")


def valid_post(title: Column, selftext: Column) -> Column:
    """A post is kept when the title is non-empty and the body is not blank.

    A title of spaces passes; a body of spaces, tabs or newlines does not. NULLs fail.
    """
    return F.coalesce(
        title.isNotNull() & (title != "") & selftext.isNotNull() & is_blank_free(selftext),
        F.lit(False),
    )
