"""Tokenisers, word filters and the client-app name used by the keyword and source reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the first dashboard version splits text: U+0009-U+000D, U+001C-U+001F,
# U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_RUN = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

# A word in the second dashboard version: a maximal run of Unicode letters, numbers and '_'.
WORD_RUN = r"[\p{L}\p{N}_]+"

# Characters the first version strips from both ends of a kept token.
EDGE_PUNCTUATION = ".,!?:;"

# Stop words of the first dashboard version (27 words).
STOP_WORDS_V1 = (
    "the", "to", "and", "is", "in", "it", "you", "of", "for", "on", "my", "at", "with",
    "rt", "http", "https", "co", "a", "an", "de", "que", "da", "em", "um", "do", "this",
    "that",
)

# Stop words of the second dashboard version: the first list plus five more (32 words).
STOP_WORDS_V2 = STOP_WORDS_V1 + ("have", "your", "here", "will", "from")

# Minimum token length, exclusive, in code points.
MIN_WORD_LENGTH = 3

# The client name is the text of the first '...>name</a>' with no line break inside.
_ANCHOR_TEXT = r">([^\n]*?)</a>"


def strip_space(text: Column) -> Column:
    """The text without white space at either end."""
    return F.regexp_replace(text, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def whitespace_tokens(text: Column) -> Column:
    """Lower-cased text split on runs of white space, without empty tokens."""
    parts = F.split(F.lower(text), WHITESPACE_RUN)
    return F.filter(parts, lambda t: F.length(t) > 0)


def word_runs(text: Column) -> Column:
    """Lower-cased text cut into runs of letters, numbers and '_'."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)


def strip_edge_punctuation(token: Column) -> Column:
    """The token without the characters . , ! ? : ; at either end."""
    return F.btrim(token, F.lit(EDGE_PUNCTUATION))


def is_all_digits(token: Column) -> Column:
    """True when the token is made only of decimal digits."""
    return token.rlike(r"^\p{Nd}+$")


def keep_whitespace_token(token: Column) -> Column:
    """First-version keyword filter, applied to the raw token before stripping."""
    return (
        (F.length(token) > MIN_WORD_LENGTH)
        & ~token.isin(*STOP_WORDS_V1)
        & ~token.startswith("#")
        & ~token.startswith("@")
    )


def keep_word_run(word: Column) -> Column:
    """Second-version keyword filter: long enough, not a stop word, not all digits."""
    return (
        (F.length(word) > MIN_WORD_LENGTH) & ~word.isin(*STOP_WORDS_V2) & ~is_all_digits(word)
    )


def client_name(source: Column) -> Column:
    """The client application named in an HTML anchor.

    'Unknown' for a null source; the anchor text when the source holds '>name</a>'
    (possibly empty); otherwise the source unchanged.
    """
    return (
        F.when(source.isNull(), F.lit("Unknown"))
        .when(source.rlike(_ANCHOR_TEXT), F.regexp_extract(source, _ANCHOR_TEXT, 1))
        .otherwise(source)
    )
