"""Compression-based language identification.

Each language has a zstandard dictionary of raw sample text. A text is compressed with every dictionary and assigned
the language with the smallest output (Benedetto, Caglioti and Loreto, "Language Trees and Zipping", 2002).
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, min_by, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.llm.rows import coalesce_empty, with_struct_fields

UNDETERMINED = "und"
MIN_MARGIN = 0.01
MAX_LANGUAGES = 500

_EXCERPT_CHARS = 512
# Compress in chunks and sum the sizes, because a long text would otherwise act as its own dictionary.
_CHUNK_BYTES = 4096
# Zstandard stores very short inputs uncompressed regardless of the dictionary. Compressible padding prevents this.
_PADDING = bytes(64)
_LETTER_BYTES = bytes(
    byte if byte > 0x7F or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def train_dictionaries(
    labelled_docs: DataFrame, max_samples: int = 600, dictionary_bytes: int = 128 << 10
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, ordered by descending language frequency.

    Each dictionary contains excerpts from at most ``max_samples`` texts. Both the texts and the excerpt offsets are
    chosen by text hash, so training is deterministic. Rows with a null or ``und`` language or with no letters are
    ignored, and empty input produces no dictionaries. To bound the model size, more than ``MAX_LANGUAGES`` languages
    raises ``ValueError``.
    """
    training_df = labelled_docs.select(
        col("lang").cast("string"), coalesce_empty("text").alias("text")
    )
    training_df = training_df.where(col("lang") != UNDETERMINED)
    language_counts = (
        training_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The rows have more than {MAX_LANGUAGES} languages")

    # Bucket each language's texts by hash and sample the one with the minimum hash per bucket. Duplicates count once.
    hashed_df = training_df.where(col("text").rlike(r"\p{L}")).withColumn(
        "draw", xxhash64("text")
    )
    start_expr = f"1 + pmod(draw, greatest(length(text) - {_EXCERPT_CHARS}, 1))"
    excerpts_df = hashed_df.selectExpr(
        "lang",
        f"pmod(draw, {max_samples:d}) AS lot",
        "draw",
        f"substring(text, {start_expr}, {_EXCERPT_CHARS}) AS excerpt",
    )
    excerpts_by_lang = {row.lang: [] for row in language_counts}
    for row in sorted(
        excerpts_df.groupBy("lang", "lot")
        .agg(min_by("excerpt", "draw").alias("excerpt"))
        .collect()
    ):
        excerpts_by_lang[row.lang].append(_normalize_text(row.excerpt))
    return {
        lang: b"".join(excerpts)[:dictionary_bytes]
        for lang, excerpts in excerpts_by_lang.items()
        if excerpts
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on each row's full text.

    ``lang_pred`` is the language with the smallest compressed size, with ties broken by ``dictionaries`` order.
    ``score`` is its margin: the fraction of bytes saved relative to the runner-up, from 0 to 1, or 1 if there is only
    one language. A row is ``rejected`` if the margin is below ``min_margin``. Texts that are null or have no letters
    are labelled ``und``, scored 0 and rejected, as is every text if ``dictionaries`` is empty. Rows are processed
    independently without a shuffle, so duplicates are preserved. Existing columns with these names are overwritten.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dictionaries.value.items()
        }
        for texts in batches:
            yield pa.array(
                [
                    _predict_language(text.as_py(), compressors, min_margin)
                    for text in texts
                ],
                _PREDICTION_TYPE,
            )

    return with_struct_fields(
        docs, predict_language_udf(coalesce_empty("text")), *_PREDICTION_TYPE.names
    )


def filter_identified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, and return the rest unchanged."""
    predictions_df = identify_languages(
        docs.select("text", struct("*").alias("document")), dictionaries, min_margin
    )
    return predictions_df.where("NOT rejected").select("document.*")


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and collapse whitespace. ASCII digits and punctuation are dropped as weak language signals."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTER_BYTES).split(), b""]
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    window_log = (len(content) + 2 * _CHUNK_BYTES).bit_length()
    params = zstandard.ZstdCompressionParameters(
        window_log=window_log,
        hash_log=window_log - 1,
        chain_log=window_log - 1,
        search_log=3,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY,
    )
    # Pad the dictionary because Zstandard does not index its last bytes.
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\xff" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict_language(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor], min_margin: float
) -> tuple:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, True
    normalized = _normalize_text(text)
    chunks = [
        normalized[start : start + _CHUNK_BYTES] + _PADDING
        for start in range(0, len(normalized), _CHUNK_BYTES)
    ]
    compressed_sizes = {
        lang: sum(len(compressor.compress(chunk)) for chunk in chunks)
        for lang, compressor in compressors.items()
    }
    best_lang, *other_langs = sorted(compressed_sizes, key=compressed_sizes.get)
    margin = (
        1 - compressed_sizes[best_lang] / compressed_sizes[other_langs[0]]
        if other_langs
        else 1.0
    )
    return best_lang, margin, margin < min_margin
