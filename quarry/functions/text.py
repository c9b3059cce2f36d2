"""Column expressions for splitting text into words.

Two tokenizers exist on purpose, because the jobs built on them count
different things:

* ``tokens`` - whitespace tokens, used by word counts and the inverted index.
  Delimiters are exactly space, tab, LF, CR and form feed; vertical tab and
  no-break space are ordinary characters.  Case, punctuation and Unicode are
  kept as they are.
* ``clean_words`` - the pair-count cleaner: delete commas and periods, then
  take runs of ASCII word characters.  It also reproduces how a Java
  ``split("\\W+")`` treats empty lines and leading separators (see the
  function docstring).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, LF, CR, form feed.
TOKEN_DELIMITERS = r"[ \t\n\r\f]+"
# ASCII word characters used by the pair-count cleaner.
WORD_RUN = r"[A-Za-z0-9_]+"
# Characters deleted before the pair-count cleaner splits a line.
DELETED_PUNCTUATION = ",."


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line) -> Column:
    """Array of whitespace tokens of ``line`` (empty array for a blank line)."""
    return F.array_remove(F.split(_col(line), TOKEN_DELIMITERS), "")


def cleaned_text(line) -> Column:
    """``line`` with every comma and period deleted."""
    return F.translate(_col(line), DELETED_PUNCTUATION, "")


def word_runs(cleaned) -> Column:
    """Maximal runs of ASCII word characters, in order."""
    return F.regexp_extract_all(_col(cleaned), F.lit(WORD_RUN), 0)


def empty_word_rule(cleaned, words) -> Column:
    """Apply the ``split`` empty-word rule to the runs of a cleaned line.

    An empty cleaned line gives ``['']``; a line with words whose first
    character is not a word character (it does not start with its first
    word) gets ``''`` in front; a line with only separators gives ``[]``.
    """
    cleaned, words = _col(cleaned), _col(words)
    return (
        F.when(cleaned == "", F.array(F.lit("")))
        .when((F.size(words) > 0) & ~cleaned.startswith(words[0]),
              F.concat(F.array(F.lit("")), words))
        .otherwise(words)
    )


def clean_words(line, keep_empty: bool = True) -> Column:
    """Array of cleaned words of ``line``.

    Commas and periods are deleted (so ``a,b`` becomes ``ab`` and ``3.14``
    becomes ``314``); words are maximal runs of ASCII letters, digits and
    ``_``; every other character separates words.

    With ``keep_empty`` (the default) the empty-word rule of a Java
    ``split`` on non-word runs is kept (see ``empty_word_rule``).  Frames of
    many lines should prefer ``quarry.operators.pairs.clean_word_sequences``,
    which computes the cleaned text and the runs once per line.
    """
    cleaned = cleaned_text(line)
    words = word_runs(cleaned)
    return empty_word_rule(cleaned, words) if keep_empty else words


def base_name(path) -> Column:
    """Text after the last ``/`` of a path (the whole path if it has none)."""
    return F.substring_index(_col(path), "/", -1)


def code_points(s) -> Column:
    """Length of a string in Unicode code points."""
    return F.char_length(_col(s))
