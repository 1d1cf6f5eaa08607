"""Tokenization of text into lines, terms and words, and of queries into terms.

A *word* is a run of letters, decimal digits and underscores. A *term* is a word or the
text before, between or after the words of a line, excluding whitespace adjacent to a word.
No normalization is applied: case, punctuation and markup are all indexed as written.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_END = r"\r\n|\r|\n"

# Use explicit character classes because \b and \w behave differently across Java versions.
_WORD_CHAR = r"[\p{L}\p{Nd}_]"
_BLANK = r"[ \t\x0B\f]"
_BLANK_OR_SYMBOL = r"[^\p{L}\p{Nd}_\r\n]"
_SYMBOL = r"[^\p{L}\p{Nd}_\r\n \t\x0B\f]"

_WORD = f"{_WORD_CHAR}+"
_GAP_TO_LINE_END = f"{_BLANK_OR_SYMBOL}++(?!{_WORD_CHAR})"
_GAP_TO_NEXT_WORD = f"{_BLANK_OR_SYMBOL}*{_SYMBOL}"
_INDENT_OF_WORD = f"{_BLANK}++(?={_WORD_CHAR})"

# Each match also consumes the whitespace to be discarded, so the next match starts directly
# on a term. This keeps the scan linear and lets it run on whole texts instead of lines.
_TERM = (
    f"(?:{_INDENT_OF_WORD})?+({_WORD}|{_GAP_TO_LINE_END}|{_GAP_TO_NEXT_WORD}){_BLANK}*"
)


def terms(text: Column) -> Column:
    """Tokenize text into terms, in order: ``(x), y`` gives ``(``, ``x``, ``),`` and ``y``."""
    return F.regexp_extract_all(text, F.lit(_TERM), 1)


def distinct_terms(text: Column) -> Column:
    """Return the distinct terms in the text."""
    return F.array_distinct(terms(text))


def count_occurrences(text: Column, term: str) -> Column:
    """Count the occurrences of a term in the text.

    Words are matched directly by regex, which is several times faster than tokenizing the text.
    """
    # Java lookbehind only steps by code point if the pattern contains a non-BMP character.
    word_char_before = f"(?:{_WORD_CHAR}|\N{DESERET CAPITAL LETTER LONG I})"
    regex_count = F.regexp_count(
        text, F.lit(f"{term}(?!{_WORD_CHAR})(?<!{word_char_before}{term})")
    )
    token_count = F.array_size(
        F.filter(terms(text), lambda token: token == F.lit(term))
    )
    return F.when(is_word(F.lit(term)), regex_count).otherwise(token_count)


def words(text: Column) -> Column:
    """Extract the words from the text in order, excluding punctuation."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def is_word(term: Column) -> Column:
    """Check whether a term consists only of word characters."""
    return term.rlike(rf"\A{_WORD}\z")


def has_terms(text: Column) -> Column:
    """Check whether the text contains anything other than line breaks; false for null."""
    return F.coalesce(text.rlike(r"[^\r\n]"), F.lit(False))


def lines(text: Column) -> Column:
    """Split text into lines, ignoring one trailing line break. Return null for empty text."""
    body = F.regexp_replace(text, rf"(?:{LINE_END})\z", "")
    return F.when(text != "", F.split(body, LINE_END))


def query_terms(query: Column) -> Column:
    """Split a query into terms on spaces only, keeping duplicates."""
    return F.array_remove(F.split(query, " "), "")


def split_query(query: str) -> list[str]:
    """Split a query string on the driver, using the same rules as ``query_terms``."""
    return [term for term in query.split(" ") if term]
