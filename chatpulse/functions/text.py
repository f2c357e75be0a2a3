"""Text cleaning, word splitting and tokenization as native column expressions.

Cleaning deletes rather than separates: ``good<br>movie`` becomes ``goodmovie`` and
``&amp;`` becomes ``amp``.  The whitespace class is spelled out so that the JVM
regex engine treats exactly the Unicode whitespace characters as spaces (no-break,
ideographic and the other Unicode spaces count; the zero-width space does not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace characters, as ranges: tab to carriage return, file/group/record/unit
# separators and space, next line, no-break space, ogham space, en quad to hair space,
# line and paragraph separators, narrow no-break, medium mathematical and ideographic space.
WHITESPACE_CLASS = (r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

# A '<' with the shortest following run up to '>' that holds no line feed.
TAG_PATTERN = r"<[^>\n]*>"
NOT_LETTER_OR_SPACE = f"[^a-z{WHITESPACE_CLASS}]"
SPACE_RUN = f"[{WHITESPACE_CLASS}]+"

# Separators of the experimental tokenizer: space, tab, line feed, vertical tab,
# form feed and carriage return (other Unicode spaces stay inside tokens).
TOKEN_SEPARATORS = r"[ \t\n\x0B\f\r]"

# Spark ML's default English stop-word list (StopWordsRemover, "english"), 181 words.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Lower-case, delete tags, keep ASCII letters and whitespace, collapse spaces, trim.

    Null stays null; text with nothing left becomes ''.  Cleaning is idempotent.
    """
    c = F.lower(_col(text))
    c = F.regexp_replace(c, TAG_PATTERN, "")
    c = F.regexp_replace(c, NOT_LETTER_OR_SPACE, "")
    c = F.regexp_replace(c, SPACE_RUN, " ")
    return F.trim(c)


def empty_to_null(text: Column | str) -> Column:
    """'' becomes null, so that serving can label the row NA."""
    return F.nullif(_col(text), F.lit(""))


def words(cleaned: Column | str) -> Column:
    """Words of cleaned text (single-space separated); null and '' give []."""
    c = _col(cleaned)
    return F.when((c.isNull()) | (c == ""), F.array().cast("array<string>")).otherwise(
        F.split(c, " "))


def word_count(cleaned: Column | str) -> Column:
    """Number of words in cleaned text; null and '' give 0."""
    c = _col(cleaned)
    return F.when((c.isNull()) | (c == ""), F.lit(0)).otherwise(
        F.size(F.split(c, " "))).cast("int")


def tokenize(text: Column | str, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """Experimental tokens: raw text lower-cased, split on ASCII whitespace characters,
    stop words (case-insensitive) and empty tokens removed; order and repeats kept.

    Punctuation and markup stay (``it.`` is not the stop word ``it``).  Null gives [].
    """
    lowered_stop = sorted({w.lower() for w in stop_words})
    parts = F.split(F.lower(F.coalesce(_col(text), F.lit(""))), TOKEN_SEPARATORS)
    return F.filter(parts, lambda t: (t != "") & ~t.isin(lowered_stop))
