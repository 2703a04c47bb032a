"""Corpus-wide n-gram counts stored as sharded, sorted hash arrays, with distributed bulk lookups.

The counts grow with the corpus, so they are never broadcast or collected. Each shard is a row of a Parquet table
that is bucketed by shard, so the table is never shuffled either. Texts are processed in blocks of a few megabytes.
Each block emits a distinct n-gram only once, so frequent words do not create hot keys.

The numbers of blocks and shards both grow with the corpus, so with all-to-all messaging each message would end up
holding a single n-gram. Instead, a block sends to a bounded number of shard ranges. In each range, relays merge the
messages of a bounded number of senders and forward them to narrower ranges, and responses return along the same route.
This keeps messages large and bounds the fan-in of each shard.

N-grams take several times the space of their text. Large jobs therefore run in waves, counting a subset of the
shards or looking up a subset of the documents at a time, and release each wave's shuffle files before the next.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched, count, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.llm import corpus
from tabcluster.llm.arrays import (
    IndexedWords,
    from_binary,
    index_words,
    sort_hashes,
    rebatch_by_text_bytes,
    to_binary,
)
from tabcluster.llm.ngrams import (
    COUNT_SCHEMA,
    ENTRY_SCHEMA,
    TOKEN_SCHEMA,
    ShardKeyFn,
    Codebook,
    Entries,
    Tokens,
    decode_counts,
    encode_words,
    find_shard_boundaries,
    get_shard_ids,
    take_counts,
)
from tabcluster.sources.scratch import (
    RELEASE_SHUFFLES,
    new_scratch_path,
    session_settings,
    temporary_folder,
    materialize,
)

# Rows can be several megabytes each, so limit Arrow batches by size rather than by row count.
JOB_SETTINGS = RELEASE_SHUFFLES | {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Bytes of text counted per batch, sized so that the working arrays stay in the CPU cache.
BATCH_BYTES = 2**20

SHARDS_PER_TASK = 12

# Spark's limit on the number of buckets in a table.
MAX_TASKS = 100_000

# Requests are routed by ``shard`` (a shard or shard range), and responses by ``block`` (the sending block or relay).
_REQUEST_SCHEMA = "shard int, n int, block bigint, keys binary"
_RESPONSE_SCHEMA = f"shard int, n int, block bigint, {COUNT_SCHEMA}"

# Extracts the n-grams of a batch of texts, returning one ``Entries`` for each kind of n-gram.
OccurrenceFn = Callable[[pa.RecordBatch, Tokens], Iterable[Entries]]


@dataclass(frozen=True)
class SizingConfig:
    """Partitioning and batch size settings. None of them affects the results.

    The defaults need about 250 MB per Python worker. With more memory, raise ``block_bytes`` and
    ``shard_bytes`` together to shuffle fewer, larger rows.
    """

    # Bytes of text that a task processes at once, multiplied by the model order.
    block_bytes: int = 14 * 2**20
    # Bytes of training text per shard.
    shard_bytes: int = 3 * 2**20
    # Bytes of text per wave, for up to ``max_waves`` waves. More waves use less disk but take longer.
    wave_bytes: int = 128 * 2**20
    max_waves: int = 4
    # Additional waves allowed for lookups, where they are cheaper because each wave tokenizes only its own texts.
    extra_lookup_waves: int = 0
    # Maximum number of shard ranges that a block or relay sends to. More shards than this require an extra shuffle.
    fan_out: int = 1024

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("a message must have two ranges to choose from")

    def route(self, shards: int) -> list[int]:
        """Return the number of shards per destination range at each hop. The last value is always 1."""
        hops = next(hops for hops in count(1) if self.fan_out**hops >= shards)
        branching = next(factor for factor in count(1) if factor**hops >= shards)
        return [branching**hop for hop in reversed(range(hops))]

    def waves(self, text_bytes: int, extra_waves: int = 0) -> int:
        """Return the number of waves for ``text_bytes`` of text."""
        return min(
            self.max_waves + extra_waves, max(1, ceil(text_bytes / self.wave_bytes))
        )


@dataclass(frozen=True)
class Counting:
    """Shuffle plan for counting the n-grams of the ``text`` column, with A-Z lower-cased if ``fold_case`` is set."""

    texts: DataFrame
    order: int
    fold_case: bool
    sizing: SizingConfig
    text_bytes: int
    shards: int
    tasks: int
    waves: int
    # Fraction of all n-grams processed in one wave.
    share: float
    address: ShardKeyFn | None = None
    codebook: Codebook | None = None

    @classmethod
    def of(
        cls, texts: DataFrame, order: int, sizing: SizingConfig, fold_case: bool = False
    ) -> "Counting":
        """Measure the input size and choose the numbers of shards, tasks and waves."""
        text_bytes = _count_text_bytes(texts)
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        shards = max(ceil(text_bytes / sizing.shard_bytes), 2 * parallelism)
        tasks = min(max(ceil(shards / SHARDS_PER_TASK), parallelism), MAX_TASKS)
        waves = sizing.waves(text_bytes)
        return cls(
            texts, order, fold_case, sizing, text_bytes, shards, tasks, waves, 1 / waves
        )

    def for_one_wave(self, fraction: float, address: ShardKeyFn) -> "Counting":
        """Return a copy with the shard count scaled to a ``fraction`` of the n-grams, sharded by ``address``."""
        return replace(
            self,
            shards=max(ceil(self.shards * fraction), 2 * self.tasks),
            share=fraction,
            address=address,
        )

    def sent(self, occurrences: OccurrenceFn) -> DataFrame:
        """Return the messages for one wave's n-grams, with counts pre-aggregated per block on the map side."""
        split = partial(_split, BATCH_BYTES, self.fold_case)
        encode = self._encoder()
        batches_per_block = ceil(
            self.sizing.block_bytes / self.share / self.order / BATCH_BYTES
        )

        def emit_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_entries = (
                list(occurrences(batch, Tokens.of(texts)))
                for batch, texts in split(batches)
            )
            for block in batched(batch_entries, batches_per_block):
                yield from (
                    encode(Entries.concatenate(parts).summed()) for parts in zip(*block)
                )

        return self.texts.mapInArrow(emit_messages, ENTRY_SCHEMA)

    def sent_in_waves(self, occurrences: OccurrenceFn) -> Iterator[DataFrame]:
        """Return the messages for all ``occurrences``, split into waves that cover disjoint shards."""
        return (
            self.sent(
                partial(_get_wave_entries, occurrences, self.shards, self.waves, wave)
            )
            for wave in range(self.waves)
        )

    def derived(
        self,
        messages: DataFrame,
        derive: Callable[[Entries], Iterable[Entries]],
        downstream: "Counting | None" = None,
    ) -> DataFrame:
        """Sum ``messages`` per shard, apply ``derive``, and encode its summed entries for ``downstream`` or this plan."""
        encode = (downstream or self)._encoder()
        return self._summed(
            messages, lambda sums: map(encode, derive(sums)), ENTRY_SCHEMA
        )

    def table(
        self,
        parts: Iterable[DataFrame],
        depths: Sequence[int],
        compute_stats: Callable[[Entries], np.ndarray],
    ) -> tuple["NgramTable", dict[int, np.ndarray]]:
        """Aggregate and store ``parts``, which must cover disjoint shards. Each n-gram has ``depths[n - 1]`` counts.

        ``compute_stats`` returns per-shard statistics; their totals for each n are returned along with the table.
        """
        spark = self.texts.sparkSession
        shards = self.shards

        def encode_with_stats(sums: Entries) -> Iterator[pa.RecordBatch]:
            yield sums.encode(shards).append_column(
                "tally", pa.array([compute_stats(sums)], pa.list_(pa.int64()))
            )

        aggregated = (
            self._summed(
                part, encode_with_stats, f"{ENTRY_SCHEMA}, tally array<bigint>"
            )
            for part in parts
        )
        stored = _write_bucketed(spark, aggregated, self.tasks)
        stats = (
            stored.select("n", F.posexplode("tally"))
            .groupBy("n", "pos")
            .sum("col")
            .collect()
        )
        totals = {
            n: np.array([row[2] for row in sorted(stats) if row.n == n])
            for n in {row.n for row in stats}
        }
        return (
            NgramTable(
                stored.drop("tally"), shards, tuple(depths), self.fold_case, self.sizing
            ),
            totals,
        )

    def _encoder(self, span: int | None = None) -> Callable[[Entries], pa.RecordBatch]:
        """Return a function that encodes aggregated entries as messages, by default for the first hop."""
        span = span or self.sizing.route(self.shards)[0]
        return partial(
            Entries.encode,
            shards=self.shards,
            span=span,
            address=self.address,
            codebook=self.codebook,
        )

    def _summed(
        self,
        messages: DataFrame,
        finish: Callable[[Entries], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Route messages to their shards, aggregating at every hop. A range has as many relays as shards."""
        for span, next_span in pairwise(self.sizing.route(self.shards)):
            salted = messages.withColumn(
                "relay", F.pmod(F.xxhash64("keys", F.spark_partition_id()), F.lit(span))
            )
            messages = self._hop(
                salted,
                ["shard", "relay"],
                partial(_encode_sums, self._encoder(next_span)),
                ENTRY_SCHEMA,
            )
        return self._hop(messages, ["shard"], finish, schema)

    def _hop(
        self, messages: DataFrame, address: Sequence[str], finish: Callable, schema: str
    ) -> DataFrame:
        codebook = self.codebook

        def aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = []
            for batch in batches:
                if parts and sum(map(len, parts)) > 2 * len(parts[0]):
                    parts = [Entries.concatenate(parts).summed()]
                parts.append(Entries.decode(batch, codebook))
            yield from finish(Entries.concatenate(parts).summed())

        return (
            messages.repartition(self.tasks, *address)
            .groupBy(*address, "n", "width")
            .applyInArrow(aggregate, schema)
        )


class LookupResult(NamedTuple):
    """The counts of a block's distinct n-grams (one column each) and the column index of each token's n-gram."""

    counts: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class NgramTable:
    """Count table with one row per shard and n, holding sorted n-gram hashes and their counts."""

    rows: DataFrame
    shards: int
    depths: tuple[int, ...]
    fold_case: bool
    sizing: SizingConfig

    def look_up(
        self,
        texts: DataFrame,
        finish: Callable[[pa.Table, Tokens, Iterator[LookupResult]], pa.Table],
        schema: str,
        describe: Callable[
            [pa.RecordBatch, IndexedWords], pa.RecordBatch
        ] = lambda block, words: block,
    ) -> DataFrame:
        """Look up the counts of every n-gram in ``text``, apply ``finish`` to each block, and materialize the output.

        ``finish`` receives the block's non-text columns, its tokens, and the lookup results for n = 1, 2, ...
        ``describe`` can add columns before the text is dropped. N-grams missing from the table have counts of 0.
        """
        spark = texts.sparkSession
        text_bytes = _count_text_bytes(texts)
        waves = self.sizing.waves(text_bytes, self.sizing.extra_lookup_waves)
        order = len(self.depths)
        route = self.sizing.route(self.shards)
        replicas = ceil(
            text_bytes / waves / (2 * self.shards * self.sizing.shard_bytes)
        )
        to_blocks = partial(
            _to_blocks,
            partial(_split, self.sizing.block_bytes // order, self.fold_case),
            describe,
        )
        results = []
        for wave in range(waves):
            wave_texts = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(waves)) == wave)
            with temporary_folder(spark, "blocks") as folder, session_settings(
                spark, JOB_SETTINGS
            ):
                blocks = wave_texts.mapInArrow(
                    to_blocks, f"block bigint, others binary, {TOKEN_SCHEMA}"
                )
                blocks = materialize(blocks, f"{folder}/rows")
                requests = blocks.mapInArrow(
                    partial(_emit_lookup_requests, order, self.shards, route[0]),
                    _REQUEST_SCHEMA,
                )
                cogrouped = blocks.groupBy("block").cogroup(
                    self._relayed(requests, route, replicas).groupBy("block")
                )
                results.append(
                    materialize(
                        cogrouped.applyInArrow(
                            partial(_finish_block, self.depths, finish), schema
                        )
                    )
                )
        return reduce(DataFrame.unionByName, results)

    def _relayed(
        self, requests: DataFrame, route: Sequence[int], replicas: int
    ) -> DataFrame:
        """Resolve requests to shard ranges. Each relay deduplicates its senders' keys and requests them like a block."""
        span, *remaining_route = route
        if not remaining_route:
            return self._answers(requests, replicas)
        relay_id = F.shiftleft(F.col("shard").cast("bigint"), 32) + F.pmod(
            F.xxhash64("block"), F.lit(span * replicas)
        )
        relays = (
            requests.withColumn("relay", relay_id).repartition("relay").groupBy("relay")
        )
        shards = self.shards
        merged = relays.applyInArrow(
            lambda group: _merge_requests(shards, remaining_route[0], group),
            _REQUEST_SCHEMA,
        )
        cogrouped = relays.cogroup(
            self._relayed(merged, remaining_route, replicas).groupBy("block")
        )
        return cogrouped.applyInArrow(
            partial(_relay_responses, self.depths), _RESPONSE_SCHEMA
        )

    def _answers(self, requests: DataFrame, replicas: int) -> DataFrame:
        """Resolve requests per shard, replicating shards to spread the load if the input far exceeds the counted text."""
        rows, keys = self.rows, ["shard"]
        if replicas > 1:
            rows = rows.withColumn(
                "copy", F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
            )
            requests = requests.withColumn(
                "copy", F.pmod(F.hash("block"), F.lit(replicas))
            )
            keys.append("copy")
        cogrouped = requests.groupBy(*keys).cogroup(rows.groupBy(*keys))
        return cogrouped.applyInArrow(
            partial(_lookup_in_shard, self.depths), _RESPONSE_SCHEMA
        )


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(corpus.byte_count(F.col("text")) + 1)).first()[0] or 0


def _write_bucketed(
    spark: SparkSession, parts: Iterable[DataFrame], num_buckets: int
) -> DataFrame:
    """Write ``parts`` to shared scratch storage, bucketed by shard. The catalog entry exists only during the write."""
    name = f"ngrams_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "ngrams")
    try:
        with session_settings(spark, JOB_SETTINGS):
            for part in parts:
                writer = part.write.bucketBy(num_buckets, "shard").options(
                    path=path, compression="zstd"
                )
                writer.saveAsTable(name, "parquet", "append")
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _split(
    limit: int, fold_case: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    for block in rebatch_by_text_bytes(batches, limit):
        yield block, pc.ascii_lower(block["text"]) if fold_case else block["text"]


def _to_blocks(
    split: Callable, describe: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, (block, texts) in enumerate(
        split(batches), TaskContext.get().partitionId() << 32
    ):
        words = index_words(texts)
        passthrough = describe(block, words).drop_columns("text")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, passthrough.schema) as writer:
            writer.write_batch(passthrough)
        yield pa.record_batch(
            {
                "block": [block_id],
                "others": [sink.getvalue().to_pybytes()],
                **encode_words(words),
            }
        )


def _get_wave_entries(
    occurrences: OccurrenceFn, shards: int, waves: int, wave: int, *texts: object
) -> list[Entries]:
    return [
        entries.where(get_shard_ids(entries.hashes(), shards) % waves == wave)
        for entries in occurrences(*texts)
    ]


def _encode_sums(
    encode: Callable[[Entries], pa.RecordBatch], sums: Entries
) -> list[pa.RecordBatch]:
    return [encode(sums)]


def _filter_by_order(table: pa.Table, n: int) -> pa.Table:
    return table.filter(pc.equal(table["n"], n))


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def _build_requests(
    sender_id: int, n: int, unique_hashes: np.ndarray, shards: int, span: int
) -> pa.RecordBatch:
    shard_ids, offsets = find_shard_boundaries(unique_hashes, shards, span)
    routing_cols = {
        "shard": shard_ids,
        "n": np.full_like(shard_ids, n),
        "block": np.full(len(shard_ids), sender_id),
    }
    return pa.record_batch(routing_cols | {"keys": to_binary(unique_hashes, offsets)})


def _emit_lookup_requests(
    order: int, shards: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        for n, hashes in enumerate(Tokens.decode(block).grams(order), 1):
            yield _build_requests(
                block["block"][0].as_py(), n, _sorted_unique(hashes), shards, span
            )


def _iter_requested_hashes(requests: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n with the sorted, deduplicated hashes requested for it."""
    for n in pc.unique(requests["n"]).to_pylist():
        yield n, _sorted_unique(
            from_binary(_filter_by_order(requests, n)["keys"], np.uint64)
        )


def _merge_requests(shards: int, span: int, requests: pa.Table) -> pa.Table:
    relay_id = requests["relay"][0].as_py()
    return pa.Table.from_batches(
        [
            _build_requests(relay_id, n, keys, shards, span)
            for n, keys in _iter_requested_hashes(requests)
        ]
    )


def _relay_responses(
    depths: Sequence[int], requests: pa.Table, answers: pa.Table
) -> pa.Table:
    """Respond to a relay's senders, using the responses to its merged requests as a small lookup table."""
    return _lookup_counts(
        depths,
        requests,
        dict(_iter_requested_hashes(requests)),
        answers.sort_by("shard"),
    )


def _lookup_in_shard(
    depths: Sequence[int], requests: pa.Table, shard: pa.Table
) -> pa.Table:
    hashes_by_order = {
        n: from_binary(_filter_by_order(shard, n)["keys"], np.uint64)
        for n in shard["n"].to_pylist()
    }
    return _lookup_counts(depths, requests, hashes_by_order, shard.drop_columns("keys"))


def _lookup_counts(
    depths: Sequence[int],
    requests: pa.Table,
    hashes_by_order: dict[int, np.ndarray],
    counts: pa.Table,
) -> pa.Table:
    """Look up requested keys by binary search of the sorted hashes for each n. ``counts`` must be in the same order."""
    responses = []
    for n, depth in enumerate(depths, 1):
        order_requests = _filter_by_order(requests, n)
        keys = from_binary(order_requests["keys"], np.uint64)
        indices = np.full(len(keys), -1)
        if n in hashes_by_order:
            indices = np.searchsorted(hashes_by_order[n], keys)
            indices[hashes_by_order[n].take(indices, mode="clip") != keys] = -1
        offsets = (
            np.append(
                0,
                np.cumsum(
                    pc.binary_length(order_requests["keys"]).to_numpy(), dtype=np.int64
                ),
            )
            // keys.itemsize
        )
        routing_cols = {name: order_requests[name] for name in ("shard", "n", "block")}
        responses.append(
            pa.table(
                routing_cols
                | take_counts(_filter_by_order(counts, n), depth, indices, offsets)
            )
        )
    return pa.concat_tables(responses)


def _finish_block(
    depths: Sequence[int], finish: Callable, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Apply ``finish`` to a block. Responses omit the hashes, as shard order matches the block's sorted hash order."""
    tokens = Tokens.decode(block)

    def iter_lookup_results() -> Iterator[LookupResult]:
        for n, hashes in enumerate(tokens.grams(len(depths)), 1):
            sort_order, is_new = sort_hashes(hashes)
            inverse = np.empty(len(hashes), np.int32)
            inverse[sort_order] = np.cumsum(is_new, dtype=np.int32) - 1
            counts = decode_counts(
                answers.filter(pc.equal(answers["n"], n)).sort_by("shard")
            )
            yield LookupResult(
                counts.reshape(np.count_nonzero(is_new), depths[n - 1]).T, inverse
            )

    return finish(
        pa.ipc.open_stream(block["others"][0].as_py()).read_all(),
        tokens,
        iter_lookup_results(),
    )
