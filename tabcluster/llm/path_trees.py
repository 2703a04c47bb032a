"""Trees for a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018), built level by level in Spark.

Each node has two branches. A branch samples a few MinHash tokens using a hash of the current path, and partitions the
sets into children by their values for those tokens. Similar sets are likely to share a child in at least one branch,
while dissimilar sets are not. Only oversized nodes are split again, so sets that share a common passage reach deeper
levels and most others stop at the first.

Small nodes are compared exhaustively using sketches of one bit per token. Splitting cannot separate a large group of
near-duplicates, so a node also stops splitting when nearly all of its sets are similar to a pivot set. Both cases
produce candidate groups (``circle``) of possibly similar sets, emitted as one row per member and never as pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.functions.batches import rebatch_by_key
from tabcluster.llm.shingle_sets import TOKENS
from tabcluster.operators.components import union_find_roots
from tabcluster.operators.joins import join_lookup
from tabcluster.sources.scratch import snapshot, materialize

# The columns that hold a set's sketch, 64 bits each.
SKETCH_COLUMNS = [f"sketch_{i}" for i in range(TOKENS // 64)]

BRANCHES = 2

# A branch samples as many tokens as possible while a pair at the similarity threshold still shares this many children
# on average. At 1 or less, all of the pair's shared paths would eventually die out.
_MIN_OFFSPRING = 1.2
_MAX_SELECTED = 8

# The initial number of trees is based on this depth. More trees are built if it is exceeded.
_PLANNED_DEPTH = 4

# An oversized node stops splitting when this fraction of its sets are similar to its pivot.
_TIGHT_SHARE = 0.9

# Fraction of the false-negative budget allocated to the sketches. The rest goes to the trees.
_SKETCH_MISS_RATE = 0.1


@dataclass(frozen=True)
class PathForest:
    """Finds pairs with a Jaccard similarity of ``percent`` with probability ``recall``.

    Recall is higher for more similar pairs. Nodes with at most ``leaf_sets`` sets are compared exhaustively.
    """

    percent: int = 80
    recall: float = 0.9999
    leaf_sets: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 70 <= self.percent <= 100
            or not 0 < self.recall < 1
            or self.leaf_sets < 2
        ):
            raise ValueError(
                "the similarity must be 70 to 100 percent, the recall below 1, and a leaf hold two sets"
            )

    @property
    def selected(self) -> int:
        """The number of tokens each branch samples to split a node."""
        token_counts = range(1, _MAX_SELECTED + 1)
        return max(
            n
            for n in token_counts
            if BRANCHES * (self.percent / 100) ** n >= _MIN_OFFSPRING
        )

    @property
    def max_bits(self) -> int:
        """The maximum Hamming distance between candidate sketches. Bits of unequal tokens differ half of the time."""
        tail_probs = 1 - np.cumsum(_binomial_pmf((1 - self.percent / 100) / 2))
        return int(np.argmax(tail_probs <= _SKETCH_MISS_RATE * (1 - self.recall)))

    def trees_for(self, depth: int) -> int:
        """Return how many independent trees meet the recall target for a pair that must share a node at ``depth``."""
        collision_prob, miss_prob = (
            np.arange(TOKENS + 1) / TOKENS
        ) ** self.selected, 0.0
        for _ in range(depth):
            miss_prob = (1 - collision_prob + collision_prob * miss_prob) ** BRANCHES
        # All trees sample from the same tokens, so average the miss probability over the number of matching tokens.
        match_pmf = _binomial_pmf(self.percent / 100)
        max_miss_rate = (1 - _SKETCH_MISS_RATE) * (1 - self.recall)
        return next(
            num_trees
            for num_trees in count(1)
            if match_pmf @ miss_prob**num_trees <= max_miss_rate
        )

    def circles(self, sets_df: DataFrame) -> DataFrame:
        """Return candidate groups as rows of ``circle`` and ``id``.

        ``sets_df`` holds distinct sets, each with a random ``id``, its ``tokens`` and its sketch. ``circle`` is the id
        of one member of the group. Sets that are not similar to any other are omitted.
        """
        leaf_dfs, group_dfs, num_built, depth = [], [], 0, _PLANNED_DEPTH
        while num_built < (num_required := self.trees_for(depth)):
            roots = F.array(
                *(
                    F.xxhash64(F.lit(self.seed), F.lit(tree))
                    for tree in range(num_built, num_required)
                )
            )
            for level, (leaf_df, group_df) in enumerate(
                self._levels(sets_df.withColumn("nodes", roots)), start=1
            ):
                leaf_dfs.append(leaf_df.select("node", "id", *SKETCH_COLUMNS))
                group_dfs.append(group_df)
                depth = max(depth, level)
            num_built = num_required
        sorted_df = (
            reduce(DataFrame.union, leaf_dfs)
            .repartition("node")
            .sortWithinPartitions("node", "id")
        )
        candidates_df = sorted_df.mapInArrow(
            partial(_compare_leaves, self.max_bits), "circle bigint, id bigint"
        )
        return reduce(
            DataFrame.union, filter(None, group_dfs), candidates_df
        ).distinct()

    def _levels(
        self, pending_df: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame | None]]:
        """Yield the members of small nodes and the near-duplicate groups for each level below the input ``nodes``.

        Levels are materialized without tokens. A set that needs further splitting is stored once, with a list of its
        nodes.
        """
        branches = F.explode(F.array(*map(self._child, range(BRANCHES)))).alias("node")
        while True:
            level = snapshot(
                pending_df.withColumn("node", F.explode("nodes")).select(
                    branches, "id", *SKETCH_COLUMNS
                ),
                materialize,
            )
            children_df = level.compacted(level.frame)
            compact = level.compacted
            sizes_df = children_df.groupBy("node").agg(
                F.count("*").alias("sets"), F.min("id").alias("circle")
            )
            oversized_nodes = snapshot(
                compact(sizes_df.where(F.col("sets") > self.leaf_sets).drop("sets"))
            )
            if not oversized_nodes.rows:
                yield children_df, None
                return
            members_df = join_lookup(children_df, oversized_nodes, ["node"])
            pivots_df = members_df.where("id = circle").select(
                "node", F.array(*SKETCH_COLUMNS).alias("pivot")
            )
            distance = sum(
                F.bit_count(F.col(name).bitwiseXOR(F.col("pivot")[i]))
                for i, name in enumerate(SKETCH_COLUMNS)
            )
            is_tight = (
                F.avg((distance <= self.max_bits).cast("int")) >= _TIGHT_SHARE
            ).alias("is_tight")
            flags_df = (
                join_lookup(members_df, pivots_df, ["node"])
                .groupBy("node", "circle")
                .agg(is_tight)
            )
            node_flags = snapshot(
                compact(flags_df), loose=F.count_if(~F.col("is_tight"))
            )
            flagged_df = join_lookup(children_df, node_flags, ["node"], "left")
            yield flagged_df.where("is_tight IS NULL"), flagged_df.where(
                "is_tight"
            ).select("circle", "id")
            if not node_flags.figures["loose"]:
                return
            to_split_df = (
                flagged_df.where("NOT is_tight")
                .groupBy("id")
                .agg(F.collect_list("node").alias("nodes"))
            )
            pending_df = materialize(
                join_lookup(pending_df.drop("nodes"), compact(to_split_df), ["id"])
            )

    def _child(self, branch: int) -> Column:
        """Return the path hash of a set's child node on ``branch``. Each token occupies two bytes of ``tokens``."""
        sample_hashes = (
            F.hash("node", F.lit(branch), F.lit(i)) for i in range(self.selected)
        )
        values = (
            F.substring("tokens", 2 * F.pmod(sample_hash, F.lit(TOKENS)) + 1, 2)
            for sample_hash in sample_hashes
        )
        return F.xxhash64("node", F.lit(branch), *values)


def _binomial_pmf(p: float) -> np.ndarray:
    return np.array(
        [comb(TOKENS, k) * p**k * (1 - p) ** (TOKENS - k) for k in range(TOKENS + 1)]
    )


def _compare_leaves(
    max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise within each node and yield the connected components of the candidate pairs."""
    for batch in rebatch_by_key(batches, "node"):
        has_next = np.append(np.diff(batch["node"].to_numpy()) == 0, False)
        batch = batch.filter(has_next | np.roll(has_next, 1))
        nodes = batch["node"].to_numpy()
        ids = batch["id"].to_numpy()
        sketches = np.column_stack(
            [batch[name].to_numpy().view(np.uint64) for name in SKETCH_COLUMNS]
        )
        ends = np.searchsorted(nodes, nodes, side="right")
        roots = np.arange(len(ids))
        active = np.arange(len(ids))
        for gap in count(1):
            active = active[active + gap < ends[active]]
            if not len(active):
                break
            unmerged = active[roots[active] != roots[active + gap]]
            matches = unmerged[
                np.bitwise_count(sketches[unmerged] ^ sketches[unmerged + gap]).sum(
                    axis=1
                )
                <= max_bits
            ]
            if len(matches):
                roots = union_find_roots(
                    len(ids), roots[matches], roots[matches + gap]
                )[roots]
        has_match = np.bincount(roots)[roots] > 1
        yield pa.record_batch({"circle": ids[roots[has_match]], "id": ids[has_match]})
