"""Text column expressions. All lengths and positions are in Unicode code points."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    sha2,
    substring,
    unhex,
)

# Unicode White_Space plus U+001C to U+001F. By default, Spark's trim removes only ASCII spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# A sequence of letters and digits, with optional inner apostrophes. Possessive quantifiers prevent
# a stack overflow in the regex engine on long tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:'[\p{L}\p{N}]++)*+"

# Chinese and Japanese scripts, which do not separate words with spaces.
UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"

HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"
MENTION_PATTERN = r"(?<![a-z0-9_-])u/(?=([a-z0-9_-]+))"

# Any character not in ``WHITE_SPACE``. Avoids an explicit list, which Java would scan linearly.
_NOT_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"

# Start with the literal so the regex engine evaluates the lookbehind only where "http" matches.
LINK_PATTERN = f"http(?<!{_NOT_SPACE}http)s?://{_NOT_SPACE}*"


def strip_text(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return coalesce(ltrim(text, lit(WHITE_SPACE)) == "", lit(True))


def truncate_text(text: Column | str, max_chars: int) -> Column:
    """Return the first ``max_chars`` characters."""
    return substring(text, 1, max_chars)


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest, used instead of the full text in equality comparisons."""
    return unhex(sha2(text, 256))


def split_into_chunks(text: Column | str, chunk_size: int) -> Column:
    """Split the text into chunks of ``chunk_size`` characters. The last chunk may be shorter."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{chunk_size}}}"), 0)


def tokenize(text: Column | str, by_script: bool = False) -> Column:
    """Split the text into lowercase tokens, in order. Null text yields an empty array.

    With ``by_script``, each character in ``UNSPACED_SCRIPTS`` becomes a separate token.
    """
    tokens = _find_all(lower(text), TOKEN_PATTERN, 0)
    if not by_script:
        return tokens
    return _find_all(
        array_join(tokens, " "), f"[{UNSPACED_SCRIPTS}]|[^ {UNSPACED_SCRIPTS}]++", 0
    )


def distinct_tokens(text: Column | str) -> Column:
    """Return the distinct tokens in order of first appearance."""
    return array_distinct(tokenize(text))


def hashtags(text: Column | str) -> Column:
    """Extract distinct hashtags, lowercased and without the leading '#'."""
    return array_distinct(_find_all(lower(text), HASHTAG_PATTERN, 1))


def mentions(text: Column | str) -> Column:
    """Extract distinct lowercased forum handles from 'u/handle' mentions."""
    return array_distinct(_find_all(lower(text), MENTION_PATTERN, 1))


def links(text: Column | str) -> Column:
    """Extract distinct whitespace-delimited URLs that start with 'http://' or 'https://'."""
    return array_distinct(_find_all(text, LINK_PATTERN, 0))


def _find_all(text: Column | str, pattern: str, group: int) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), group)
