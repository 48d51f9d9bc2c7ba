"""Joins that handle duplicate, null and skewed keys."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from rollbook.functions.codes import is_in
from rollbook.functions.columns import all_of, array, aliased_columns, sum_columns
from rollbook.operators.reshape import with_expressions, project, union_by_name

# A key is hot if it produces at least this many joined rows. The hottest keys are each salted across SALT_BUCKETS
# tasks; the rest are too small a share of the data to cause skew and are joined normally.
HOT_ROWS = 250_000
SALT_BUCKETS = 256
MAX_HOT_KEYS = 1000
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 1 << 21


def join_all(tables: Sequence[DataFrame], *key: str) -> DataFrame:
    """Inner join tables that have only their key columns in common."""
    return reduce(lambda left, right: left.join(right, list(key)), tables)


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match. The key columns appear once in the result."""
    aliases = {column: f"_right_{column}" for column in key}
    condition = all_of(f"{column} <=> {alias}" for column, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def preaggregated_join(
    tables: Sequence[DataFrame],
    key: str,
    by: Sequence[str],
    summed: Sequence[str],
    count: str,
) -> DataFrame:
    """Compute the row count and sums of the tables' inner join, grouped by ``key`` and ``by``.

    The full join is never materialised. Each table is aggregated first and its sums are then multiplied by
    the other tables' row counts, so a key duplicated in several tables costs the sum of its row counts
    rather than their product (Yan and Larson, "Eager Aggregation and Lazy Aggregation", 1995).
    """
    count_cols = [f"_rows_{index}" for index in range(len(tables))]
    aggregated, scaled_sums = [], {}
    for table, count_col in zip(tables, count_cols):
        group_cols, sum_cols = (
            [column for column in columns if column in table.columns]
            for columns in (by, summed)
        )
        aggregated.append(
            table.groupBy(key, *group_cols).agg(
                *aliased_columns(**{count_col: "count(*)"}), *sum_columns(*sum_cols)
            )
        )
        other_count_cols = [other for other in count_cols if other != count_col]
        scaled_sums.update(
            {column: " * ".join([column, *other_count_cols]) for column in sum_cols}
        )
    measures = {
        count: " * ".join(count_cols),
        **{column: scaled_sums[column] for column in summed},
    }
    return project(join_all(aggregated, key), key, *by, **measures)


def filter_unique_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs exactly once."""
    value_aggs = {column: f"min({column})" for column in rows.columns if column != key}
    return (
        rows.groupBy(key)
        .agg(*aliased_columns(_rows="count(*)", **value_aggs))
        .filter("_rows = 1")
        .drop("_rows")
    )


def salted_join(
    tables: Sequence[DataFrame], key: str, unique: Sequence[DataFrame] = ()
) -> DataFrame:
    """Inner join tables on an integer key, salting hot keys to avoid skew.

    Each hot key is salted in the table with the most rows for it and replicated in the others. The
    ``unique`` tables are also joined, but have at most one row per key, so they are not scanned for hot keys.
    """
    table_by_hot_key = _find_skewed_join_keys(tables, key)
    if not table_by_hot_key:
        return join_all([*tables, *unique], key)

    def add_salt(table: DataFrame, index: int) -> DataFrame:
        should_salt = is_in(
            key,
            [
                value
                for value, table_index in table_by_hot_key.items()
                if table_index == index
            ],
        )
        # The partition ID spreads exact duplicates. Row order is not used, so a retried task assigns the same salts.
        salt = f"pmod(hash(spark_partition_id(), {', '.join(table.columns)}), {SALT_BUCKETS})"
        salts = (
            f"CASE WHEN {should_salt} THEN array({salt})"
            f" WHEN {is_in(key, table_by_hot_key)} THEN sequence(0, {SALT_BUCKETS - 1}) ELSE array(0) END"
        )
        non_null = table.filter(f"{key} IS NOT NULL")
        return project(
            with_expressions(non_null, _salts=salts),
            *table.columns,
            _salt="explode(_salts)",
        )

    salted_tables = [
        add_salt(table, index) for index, table in enumerate([*tables, *unique])
    ]
    return join_all(salted_tables, key, "_salt").drop("_salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str,
    hot: Collection[int] | None = None,
) -> DataFrame:
    """Left, semi or anti join wide rows to a lookup table with unique keys. The first key column must be an integer.

    Rows where that column is null or ``hot`` are salted, and the lookup table's hot rows are replicated to every
    salt. If ``hot`` is not given, hot keys are detected by scanning that column alone.
    """
    is_hot = is_in(
        key[0], _find_skewed_join_keys([rows], key[0]) if hot is None else hot
    )
    salted = with_expressions(
        rows,
        _salt=f"if({key[0]} IS NULL OR {is_hot}, spark_partition_id() % {SALT_BUCKETS}, 0)",
    )
    replicated = with_expressions(
        table, _salt=f"explode(if({is_hot}, sequence(0, {SALT_BUCKETS - 1}), array(0)))"
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def spread_lookup(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join narrow rows to a lookup table with unique keys. Keys can be of any type, and any key may be hot.

    All rows are salted by ``spread_by``, and each lookup row is replicated only to the salts that occur with its key.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = with_expressions(rows, _salt=f"pmod(xxhash64({spread_by}), {num_salts})")
    replicated = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def bloom_prefilter(rows: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the rows whose key is in ``table``, plus some false positives, without shuffling ``rows``.

    Broadcasts a single-hash Bloom filter of bounded size. Rows with the same key are all kept or all dropped, and
    null keys match. The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*key)
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(broadcast(bloom_filter), is_set, "left_semi")


def collect_hot_keys(sizes: DataFrame) -> list[Row]:
    """Collect up to ``MAX_HOT_KEYS`` keys whose row count, ``size``, is at least ``HOT_ROWS``, largest first."""
    return (
        sizes.filter(f"size >= {HOT_ROWS}")
        .orderBy(desc("size"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )


def _find_skewed_join_keys(tables: Sequence[DataFrame], key: str) -> dict[int, int]:
    """Map each of the hottest keys to the index of the table with the most rows for it."""
    keys = union_by_name(
        project(table, key, position=index) for index, table in enumerate(tables)
    )
    counts = [
        f"greatest(count_if(position = {index}), 1D)" for index in range(len(tables))
    ]
    sizes = (
        keys.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*aliased_columns(counts=array(counts), size=" * ".join(counts)))
    )
    return {
        row[key]: row.counts.index(max(row.counts)) for row in collect_hot_keys(sizes)
    }


def overlap_join(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str], bin_width: int = 64
) -> DataFrame:
    """Join rows in the same group whose ranges overlap, and add the ``overlap`` length.

    Each side must have non-negative integer columns ``start`` (inclusive) and ``stop`` (exclusive), with
    disjoint, non-empty ranges within each group. This is a binned range join, so a row is compared
    with at most ``bin_width`` others per bin, regardless of group size.
    """

    def explode_bins(rows: DataFrame, side: str) -> DataFrame:
        bins = f"explode(sequence(start DIV {bin_width}, (stop - 1) DIV {bin_width}))"
        return with_expressions(rows, _bin=bins).withColumnsRenamed(
            {"start": f"{side}_start", "stop": f"{side}_stop"}
        )

    start = "greatest(left_start, right_start)"
    stop = "least(left_stop, right_stop)"
    pairs = explode_bins(left, "left").join(
        explode_bins(right, "right"), [*group_cols, "_bin"]
    )
    # Long ranges match in several bins, so deduplicate by keeping only the bin where the overlap starts.
    deduplicated = pairs.filter(f"{start} < {stop} AND {start} DIV {bin_width} = _bin")
    return with_expressions(deduplicated, overlap=f"{stop} - {start}").drop(
        "_bin", "left_start", "left_stop", "right_start", "right_stop"
    )
