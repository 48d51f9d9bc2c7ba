"""Document statistics that distinguish prose from low-quality text in any whitespace-delimited language."""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rollbook.llm.rows import coalesce_empty
from rollbook.llm.stop_words import STOP_WORDS

_CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "full_stop_share": ".",
    "comma_share": ",;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+<=>@\\^_`{|}~",
}
STATISTICS = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_words",
    "stop_word_share",
    "plain_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "sentence_line_share",
)


def with_statistics(docs_df: DataFrame) -> DataFrame:
    """Add a ``statistics`` array column with the values listed in ``STATISTICS``, computed over each full text.

    All values are 0 for null or empty text. An existing ``statistics`` column is overwritten.
    """

    @arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_statistics(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    return docs_df.withColumn("statistics", statistics_udf(coalesce_empty("text")))


def compute_statistics(text: str) -> list[float]:
    """Compute the statistics for a single text, in ``STATISTICS`` order."""
    char_counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=128)[
        :128
    ].tolist()
    words = text.lower().split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_counts = Counter(words)
    n_chars, n_words, n_lines = (max(len(parts), 1) for parts in (text, words, lines))
    n_trigrams = len(words[2:])
    return [
        *(
            sum(map(char_counts.__getitem__, chars.encode())) / n_chars
            for chars in _CHARACTER_CLASSES.values()
        ),
        math.log(n_words),
        math.log(n_chars / n_words),
        math.log(n_words / n_lines),
        sum(word_counts[word] for word in word_counts.keys() & STOP_WORDS) / n_words,
        sum(map(str.isalpha, words)) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / max(n_trigrams, 1),
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((".", "?", '"', "”", "»")) for line in lines) / n_lines,
    ]
