"""Build balanced shards that co-locate linked documents, using balanced label propagation. Runs entirely in the JVM.

Linked documents start in random shards. In each round, every document finds the shard with most of its neighbours and
moves there if that pair of shards has quota left (Ugander and Backstrom, "Balanced Label Propagation for Partitioning
Massive Graphs", 2013). Unlinked documents then fill the remaining capacity.

Links are expressed as keys: two documents have one edge per shared key. Neighbours are counted per key and shard, so a
key shared by a million documents costs a million rows rather than one row per pair.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    map_entries,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from rollbook.llm.rows import (
    apply_decisions,
    hash_range_bucket,
    row_key,
    get_shuffle_partitions,
)
from rollbook.operators.joins import spread_lookup
from rollbook.operators.ranking import over, with_running_total
from rollbook.sources.literals import create_literal_table
from rollbook.sources.workspace import stage

log = logging.getLogger(__name__)

ROUNDS = 6
# Quotas are computed from one row per pair of shards, so this bounds the data that is collected and broadcast.
MAX_SHARDS = 1024

_NODE_COLUMNS = ("node", "draw", "keys")
# Each key gets one salt bucket per this many documents, capped at the number of shuffle partitions.
_DOCUMENTS_PER_SALT = 64


def assign_shards(
    docs: DataFrame,
    link_keys: Column,
    num_shards: int,
    rounds: int = ROUNDS,
    seed: int = 0,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a contiguous zero-based position in a seeded shard order.

    Shard row counts differ by at most one. ``link_keys`` is an array of keys of any type, such as a text hash, a host,
    a component id, or a page's URL plus its outlinks. Returns the assignment with the fewest cut edges found within
    ``rounds``. A group larger than a shard is necessarily split.

    Null keys and null arrays create no links. Rows with null ids and duplicate rows are treated as regular documents,
    each with its own slot. Empty input produces an empty result. Existing ``shard`` and ``slot`` columns are
    overwritten. The result is deterministic for the same rows and seed.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    nodes = _build_graph(docs, link_keys, seed)
    base_size, remainder = divmod(nodes.count(), num_shards)
    capacity = [base_size + (shard < remainder) for shard in range(num_shards)]

    initial = _with_random_rank(nodes.filter("size(keys) > 0")).selectExpr(
        *_NODE_COLUMNS, f"int(before % {num_shards:d}) AS shard"
    )
    linked, free_slots = _propagate_labels(stage(initial), capacity, rounds)
    full_shards = F.filter(
        lit(list(accumulate(free_slots))),
        lambda end_offset: end_offset <= col("before"),
    )
    unlinked = _with_random_rank(nodes.filter("size(keys) = 0")).withColumn(
        "shard", size(full_shards)
    )

    assignments = stage(
        linked.select("node", "draw", "shard").union(
            unlinked.select("node", "draw", "shard")
        )
    )
    return apply_decisions(
        docs,
        _with_random_rank(assignments, ["shard"]).selectExpr(
            "node.row_key", "shard", "before AS slot"
        ),
    )


def compute_move_quotas(
    move_counts: Mapping[tuple[int, int], int], free_slots: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Return how many of the proposed moves are allowed for each (origin, target) pair of shards.

    Moves in opposite directions form swaps and are always allowed. The rest share the target shard's free slots.
    """
    quotas = {
        flow: min(count, move_counts.get(flow[::-1], 0))
        for flow, count in move_counts.items()
    }
    pending = defaultdict(int)
    free_slots = list(free_slots)
    for (origin, target), count in move_counts.items():
        pending[target] += count - quotas[origin, target]
    for (origin, target), count in sorted(move_counts.items()):
        if unmatched := count - quotas[origin, target]:
            granted = min(unmatched, free_slots[target] * unmatched // pending[target])
            quotas[origin, target] += granted
            free_slots[target] -= granted
            pending[target] -= unmatched
    return quotas


def _build_graph(docs: DataFrame, link_keys: Column, seed: int) -> DataFrame:
    """Build one ``node`` per row, with a seeded hash (``draw``) and its shared ``keys``, each with a salt (``part``)."""
    keys = array_distinct(
        transform(array_compact(link_keys), lambda key: xxhash64(key))
    )
    keyed = docs.select(row_key(docs).alias("row_key"), keys.alias("keys"))
    nodes = keyed.selectExpr(
        f"struct(row_key, row_number() {over(['row_key'], ['row_key'])} AS copy) AS node",
        "keys",
    )
    node_keys = stage(
        nodes.selectExpr(
            "node", f"xxhash64({seed:d}L, node) AS draw", "explode_outer(keys) AS key"
        )
    )
    shared_keys = (
        node_keys.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return stage(
        spread_lookup(node_keys, shared_keys, "key", spread_by="draw")
        .withColumn("part", pmod("draw", _salt_count(docs)))
        .groupBy("node", "draw")
        .agg(collect_list(when(col("size") > 1, struct("key", "part"))).alias("keys"))
    )


def _propagate_labels(
    assignments: DataFrame, capacity: list[int], rounds: int
) -> tuple[DataFrame, list[int]]:
    """Return the best shard assignment found for the linked documents, and the free slots left in each shard."""
    base_size, remainder = divmod(assignments.count(), len(capacity))
    free_slots = [
        limit - base_size - (shard < remainder) for shard, limit in enumerate(capacity)
    ]
    best = None
    for round_num in range(rounds + 1):
        proposals = stage(_propose_moves(assignments, free_slots, round_num))
        flows = (
            proposals.groupBy("shard", "wanted")
            .agg(F.count("*").alias("rows"), F.sum("cut").alias("cut"))
            .collect()
        )
        edge_cut = sum(flow.cut for flow in flows) / 2
        log.info("%.0f edges are cut after %d rounds", edge_cut, round_num)
        if best is None or edge_cut < best[0]:
            best = edge_cut, proposals, free_slots
        move_counts = {
            (flow.shard, flow.wanted): flow.rows
            for flow in flows
            if flow.wanted is not None
        }
        quotas = compute_move_quotas(move_counts, free_slots)
        if round_num == rounds or not any(quotas.values()):
            break
        assignments = _apply_moves(
            proposals,
            {
                flow: quota
                for flow, quota in quotas.items()
                if quota < move_counts[flow]
            },
        )
        net_outflow = Counter()
        for (origin, target), quota in quotas.items():
            net_outflow.update({origin: quota, target: -quota})
        free_slots = [
            free + net_outflow[shard] for shard, free in enumerate(free_slots)
        ]
    return best[1:]


def _propose_moves(
    assignments: DataFrame, free_slots: list[int], round_num: int
) -> DataFrame:
    """Add each document's ``cut`` edge count and, for proposed moves, the target shard (``wanted``) and ``gain``."""
    node_keys = assignments.selectExpr("node", "draw", "shard", "inline(keys)")
    shard_counts = (
        node_keys.groupBy("key", "shard")
        .count()
        .groupBy("key")
        .agg(
            expr("map_from_entries(collect_list(struct(shard, count))) AS spread"),
            F.sum("count").alias("size"),
        )
        .withColumn("part", explode(sequence(lit(0), _salt_count(assignments) - 1)))
    )
    merge_counts = "(sums, more) -> map_zip_with(sums, more, (_, one, other) -> coalesce(one, 0L) + coalesce(other, 0L))"
    nodes = (
        node_keys.join(shard_counts, ["key", "part"])
        .groupBy("node", "draw", "shard")
        .agg(
            expr("collect_list(struct(key, part)) AS keys"),
            expr(
                f"aggregate(collect_list(spread), cast(map() AS map<int, bigint>), {merge_counts}) AS around"
            ),
            expr("sum(size - 1D) AS degree"),
            expr("min(key) AS least_key"),
        )
        .withColumn("at_home", expr("around[shard] - size(keys)"))
    )

    def build_tiebreaker(shard: Column) -> Column:
        """Break near-ties consistently across a key's documents, which would otherwise just swap shards."""
        has_capacity = lit([free > 0 for free in free_slots])[shard]
        return struct(
            has_capacity.alias("has_room"),
            xxhash64(lit(round_num), "least_key", shard).alias("luck"),
        )

    def score_candidate(entry: Column) -> Column:
        gain = entry.value - col("at_home")
        tiebreaker = build_tiebreaker(entry.key)
        return struct(
            tiebreaker.has_room,
            gain.alias("gain"),
            tiebreaker.alias("appeal"),
            entry.key.alias("shard"),
        )

    candidates = F.filter(
        map_entries("around"),
        lambda entry: (entry.key != nodes.shard) & (entry.value > nodes.at_home),
    )
    scored = nodes.withColumn("best", array_max(transform(candidates, score_candidate)))
    should_move = (col("best.gain") > size("keys")) | (
        col("best.appeal") > build_tiebreaker(col("shard"))
    )
    target_shard = when(should_move, col("best.shard")).alias("wanted")
    return scored.select(
        *_NODE_COLUMNS,
        "shard",
        target_shard,
        "best.gain",
        expr("degree - at_home AS cut"),
    )


def _apply_moves(
    proposals: DataFrame, move_limits: Mapping[tuple[int, int], int]
) -> DataFrame:
    """Apply the proposed moves. For shard pairs in ``move_limits``, a higher ``floor(log2(gain))`` takes priority."""
    if not move_limits:
        return proposals.selectExpr(*_NODE_COLUMNS, "coalesce(wanted, shard) AS shard")
    schema = {"shard": "int", "wanted": "int", "quota": "bigint"}
    quotas = create_literal_table(
        proposals.sparkSession,
        schema,
        [(*flow, quota) for flow, quota in move_limits.items()],
    )
    with_quotas = proposals.join(broadcast(quotas), ["shard", "wanted"], "left")
    bucket_expr = f"struct(-floor(log2(gain)), {hash_range_bucket(proposals)})"
    ranked = with_running_total(
        with_quotas.filter("quota > 0"),
        "1",
        ["draw", "node"],
        ["shard", "wanted"],
        bucket_expr,
    )
    unranked = with_quotas.filter("quota IS NULL OR quota = 0")
    return stage(
        ranked.selectExpr(
            *_NODE_COLUMNS, "if(before < quota, wanted, shard) AS shard"
        ).union(
            unranked.selectExpr(
                *_NODE_COLUMNS,
                "if(quota IS NULL, coalesce(wanted, shard), shard) AS shard",
            )
        )
    )


def _salt_count(df: DataFrame) -> Column:
    return least(
        ceil(col("size") / _DOCUMENTS_PER_SALT), lit(get_shuffle_partitions(df))
    )


def _with_random_rank(nodes: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``before``, each node's zero-based rank within its group, ordered by ``draw``."""
    return with_running_total(
        nodes, "1", ["draw", "node"], partition_by, hash_range_bucket(nodes)
    )
