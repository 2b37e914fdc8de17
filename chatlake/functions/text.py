"""Text expressions: channel keys, case-insensitive matching and word splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property, in code-point order:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def channel_key(col: Column | str = "channel_name") -> Column:
    """The channel key: the lower-cased display name, spaces kept."""
    return F.lower(_col(col))


# Collation that ignores both case and accents (Spark's ICU-based collations).
ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def equals_ignore_case(col: Column | str, value: str, ignore_accents: bool = False) -> Column:
    """``col`` equals ``value`` ignoring case; no trimming, nulls never match.

    With ``ignore_accents`` the comparison also ignores accents (``Café``
    equals ``cafe``), through an accent-insensitive collation.
    """
    if ignore_accents:
        return F.collate(_col(col), ACCENT_INSENSITIVE) == F.lit(value)
    return F.lower(_col(col)) == F.lower(F.lit(value))


def contains_text(col: Column | str, keyword: str, ignore_accents: bool = False) -> Column:
    """``col`` contains ``keyword`` literally (``%`` and ``_`` are ordinary), ignoring case."""
    if ignore_accents:
        return F.contains(F.collate(_col(col), ACCENT_INSENSITIVE), F.lit(keyword))
    return F.contains(F.lower(_col(col)), F.lower(F.lit(keyword)))


def clean_like_keyword(keyword: str) -> str:
    """Remove a backslash that precedes an ordinary character.

    Only ``%``, ``_`` and a backslash itself may follow the escape character
    in a LIKE pattern; any other escaped character is taken literally.
    """
    out = []
    i = 0
    while i < len(keyword):
        ch = keyword[i]
        if ch == "\\" and i + 1 < len(keyword):
            nxt = keyword[i + 1]
            if nxt in "%_\\":
                out.append(ch + nxt)
            else:
                out.append(nxt)
            i += 2
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def like_contains(col: Column | str, keyword: str) -> Column:
    """``col ILIKE '%keyword%'``: ``%`` and ``_`` in the keyword are wildcards."""
    return _col(col).ilike("%" + clean_like_keyword(keyword) + "%")


def split_words(col: Column | str) -> Column:
    """Lower-cased words of a text, split on runs of Unicode white space.

    Every white-space code point is first mapped to a plain space with
    ``translate``, so the split is on one literal character rather than a
    character-class regex; empty pieces from runs and edges are removed.
    """
    spaced = F.translate(F.lower(_col(col)), UNICODE_SPACES, " " * len(UNICODE_SPACES))
    return F.array_remove(F.split(spaced, " "), "")


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object, with nothing before or after it.

    Spark's JSON parser stops after the first value. Inside a list that ends in
    a zero, trailing text breaks the list or adds elements to it.
    """
    listed = F.from_json(
        F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", {"allowSingleQuotes": "false"}
    )
    whole = (F.size(listed) == 2) & (F.get(listed, F.lit(1)) == "0")
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & whole, F.lit(False))
