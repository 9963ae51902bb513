"""Tokenization and n-gram extraction for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokenize_words(text: Column | str, min_length: int = 1) -> Column:
    """Lower-case the text and extract its a-z tokens in order. Null yields an empty array."""
    lowered = F.coalesce(F.lower(text), F.lit(""))
    return F.regexp_extract_all(lowered, F.lit(f"[a-z]{{{min_length},}}"), 0)


def extract_ngrams(words_column: str, max_words: int) -> Column:
    """Extract the distinct n-grams of one to ``max_words`` words from an array column."""

    def append_word(ngram: Column, word: Column) -> Column:
        return F.concat(ngram, F.lit(" "), word)

    ngrams = [F.col(words_column)]
    for n in range(2, max_words + 1):
        ngrams.append(
            F.zip_with(
                ngrams[-1], F.slice(words_column, n, F.size(words_column)), append_word
            )
        )
    # N-grams that would extend past the end of the text are null, so drop them.
    return F.array_except(F.concat(*ngrams), F.array(F.lit(None)))
