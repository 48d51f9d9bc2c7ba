"""Profile code lookups against the code book, which has one row per code set and code.

The joins have no broadcast hint. Spark broadcasts the code book automatically based on its size on disk.
"""

from pyspark.sql import DataFrame

from rollbook.functions.columns import text
from rollbook.operators.reshape import project


def with_label(
    df: DataFrame, code_book: DataFrame, code_set: str, output_col: str
) -> DataFrame:
    """Add the label for the ``code_set`` column as ``output_col``. Null or unknown codes get a null label."""
    labels = project(
        code_book.filter(f"code_set = {text(code_set)}"),
        **{code_set: "code", output_col: "label"},
    )
    return df.join(labels, code_set, "left")


def with_ptr_limit(df: DataFrame, code_book: DataFrame) -> DataFrame:
    """Add ``ptr_limit``, the legal maximum pupil-teacher ratio, dropping rows whose ``school_category`` has none."""
    ptr_limits = code_book.filter(
        "code_set = 'school_category' AND ptr_limit IS NOT NULL"
    )
    return df.join(
        project(ptr_limits, "ptr_limit", school_category="code"), "school_category"
    )
