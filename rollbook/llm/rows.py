"""Helpers for computing decisions on narrow rows and joining them back to the documents without skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, xxhash64


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def coalesce_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add struct fields as top-level columns. If a UDF produces the struct, Spark evaluates it only once."""
    return df.withColumns({name: struct[name] for name in names})


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Hot keys are split this many ways, so salting scales with the cluster."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_range_bucket(df: DataFrame) -> str:
    """Return SQL that buckets the uniform 64-bit hash ``draw`` into ordered ranges, one per shuffle partition."""
    return f"shiftright(shiftright(draw, 32) * {get_shuffle_partitions(df)}, 32)"


def row_key(docs: DataFrame) -> Column:
    """Build a compact, non-null join key that distinguishes rows even when ids are null or duplicated.

    Only fully identical rows share a key, and those are interchangeable.
    """
    # Maps and variants cannot be hashed directly, and xxhash64 skips nulls.
    values = [
        (
            column(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else column(name)
        )
        for name, dtype in docs.dtypes
    ]
    row_hash = xxhash64(*values, *(value.isNull() for value in values))
    [(_, id_type)] = docs.select("doc_id").dtypes
    # A stored key is read back with nullable fields. Match that type to avoid a cast and an extra shuffle in joins.
    return F.struct("doc_id", row_hash).cast(
        f"struct<doc_id: {id_type}, content: bigint>"
    )


def apply_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join ``decisions`` to the documents on ``row_key``, returning one row per decision with its other columns added.

    Documents with no decision are dropped, and those with several are repeated. Texts are shuffled only once.
    """
    keyed = docs.select(row_key(docs).alias("row_key"), F.struct("*").alias("document"))
    row_num = row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    joined = (
        keyed.withColumn("repeat", row_num)
        .filter("repeat = 1")
        .drop("repeat")
        .join(decisions, "row_key")
    )
    decision_cols = [name for name in decisions.columns if name != "row_key"]
    doc_cols = [
        col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in decision_cols
    ]
    return joined.select(*doc_cols, *decision_cols)
