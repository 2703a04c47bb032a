"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed permutation assigns
each sequence a slot. Each range of slots is one file of fixed-size records, so a trainer reads sequentially and
can resume at any slot with one seek. The output directory contains:

- ``shard-NNNNNN.bin``: the records, with no header or delimiters;
- ``index``: a Parquet row for each slot, with its checksum and document ids;
- ``manifest.json``: the layout, written last, so a directory without it is incomplete.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabcluster.llm import corpus
from tabcluster.llm.arrays import (
    from_binary,
    concat_ranges,
    rebatch_by_text_bytes,
    to_binary,
)
from tabcluster.llm.offsets import Offsets
from tabcluster.llm.permutation import FeistelPermutation
from tabcluster.llm.tokenizer import BytePairTokenizer
from tabcluster.sources.files import Location
from tabcluster.sources.scratch import (
    RELEASE_SHUFFLES,
    session_settings,
    temporary_folder,
)

BATCH_BYTES = 6 * 2**20
MANIFEST = "manifest.json"

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}

_FRAGMENT_FIELDS = "shard int, slot bigint, sequence bigint, start bigint, doc_id bigint, tokens binary"
_INDEX = pa.schema(
    {
        "slot": pa.int64(),
        "shard": pa.int32(),
        "byte_offset": pa.int64(),
        "sequence": pa.int64(),
        "n_tokens": pa.int32(),
        "crc32": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to locate a slot and map it back to its sequence in the token stream."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_token: int
    key: int

    @property
    def sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The record size in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """The permutation that maps sequences to slots."""
        return FeistelPermutation(self.sequences, self.key)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: BytePairTokenizer,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    key: int = 42,
    max_waves: int = 4,
) -> DataFrame:
    """Tokenize ``docs``, write the shards to a new directory and return the index.

    The index has each ``slot``'s ``shard``, ``byte_offset``, ``sequence`` in the stream, ``n_tokens`` excluding
    padding, ``crc32`` and ``doc_ids``. Documents are ordered by a hash seeded with ``key``, each followed
    by the end token, which also pads the last sequence. The output depends on the rows and the key, not on
    partitioning, so task retries are idempotent. Shards are written in up to ``max_waves`` waves,
    so that only a fraction of the tokens is being shuffled at any time.

    A null or empty text produces only the end token, and a long text spans several sequences. Null ids and
    duplicate rows are preserved, hash ties are broken by ascending id, and other columns are ignored.
    Empty input produces no shards. Executors must be able to access ``path`` through PyArrow; a directory that
    PyArrow can't access is rejected before any text is read.
    """
    if min(sequence_length, shard_sequences, max_waves) < 1:
        raise ValueError("sequences, shards and waves must not be empty")
    spark = docs.sparkSession
    output_dir = Location(spark, path)
    if output_dir.exists():
        raise FileExistsError(f"{output_dir} already exists")
    _create_and_verify_directory(output_dir)
    sort_key = F.xxhash64(F.lit(key), corpus.doc_id(), corpus.text())
    texts_df = docs.select(corpus.doc_id(), sort_key.alias("draw"), corpus.valid_text())
    tokenize = partial(_tokenize_batches, spark.sparkContext.broadcast(tokenizer.ranks))
    tokenized_df = texts_df.mapInArrow(
        tokenize, "doc_id bigint, draw bigint, size bigint, tokens binary"
    )

    with temporary_folder(spark, "stream") as temp_dir, session_settings(
        spark, RELEASE_SHUFFLES
    ):
        offsets = Offsets.of(
            tokenized_df, groups=[], ties=["doc_id"], path=f"{temp_dir}/documents"
        )
        # Safe to collect: without groups there are only a few buckets per shuffle partition, regardless of corpus size.
        bucket_table = offsets.starts.frame.toArrow().sort_by("bucket")
        bucket_starts = spark.sparkContext.broadcast(
            (bucket_table["bucket"].to_numpy(), bucket_table["bucket_start"].to_numpy())
        )
        total_tokens = int(bucket_table["bucket_size"].to_numpy().sum())
        layout = ShardLayout(
            total_tokens,
            sequence_length,
            shard_sequences,
            tokenizer.dtype.str,
            tokenizer.end_token,
            key,
        )
        waves = max(
            1,
            min(max_waves, -(-layout.shards // spark.sparkContext.defaultParallelism)),
        )
        for wave in range(waves):
            fragments_df = offsets.rows.mapInArrow(
                partial(_split_into_fragments, layout, bucket_starts, wave, waves),
                _FRAGMENT_FIELDS,
            )
            sorted_df = fragments_df.repartition("shard").sortWithinPartitions(
                "slot", "start"
            )
            index_df = sorted_df.mapInArrow(
                partial(_write_shard_files, layout, str(output_dir)),
                from_arrow_schema(_INDEX),
            )
            index_df.write.parquet(str(output_dir / "index"), mode="append")
    (output_dir / MANIFEST).write_text(json.dumps(asdict(layout)))
    return spark.read.schema(from_arrow_schema(_INDEX)).parquet(
        str(output_dir / "index")
    )


def read_layout(path: str) -> ShardLayout:
    """Read the layout from the manifest of a completed shard directory."""
    fs, root = _resolve_file_system(path)
    with fs.open_input_stream(f"{root}/{MANIFEST}") as file:
        return ShardLayout(**json.loads(file.read()))


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each slot's token ids in training order, starting at ``first_slot``. Does not require Spark."""
    layout, (fs, root) = read_layout(path), _resolve_file_system(path)
    for shard in range(first_slot // layout.shard_sequences, layout.shards):
        with fs.open_input_file(_shard_path(root, shard)) as file:
            file.seek(
                min(
                    max(first_slot - shard * layout.shard_sequences, 0) * layout.stride,
                    file.size(),
                )
            )
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype)


def arrow_uri(path: str) -> str:
    """Convert a scheme-qualified Hadoop path to a PyArrow URI."""
    scheme, _, rest = path.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe=':/@')}"


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    return (
        FileSystem.from_uri(arrow_uri(path))
        if urlsplit(path).scheme
        else (LocalFileSystem(), path)
    )


def _create_and_verify_directory(directory: Location) -> None:
    """Create the directory through Hadoop and verify that it is visible to PyArrow."""
    fs, root = _resolve_file_system(str(directory))
    directory.make_folder()
    if fs.get_file_info(root).type != FileType.Directory:
        raise OSError(
            f"PyArrow does not find {directory}, so tasks could not write shards there"
        )


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:06d}.bin"


def _tokenize_batches(
    ranks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch in rebatch_by_text_bytes(batches, BATCH_BYTES):
        encode = encode or BytePairTokenizer(ranks.value).batch_encoder()
        tokens, sizes = encode(batch["text"])
        packed_tokens = to_binary(tokens, np.append(0, np.cumsum(sizes)))
        yield batch.drop_columns("text").append_column(
            "size", pa.array(sizes)
        ).append_column("tokens", packed_tokens)


def _split_into_fragments(
    layout: ShardLayout,
    bucket_starts: Broadcast,
    wave: int,
    waves: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and yield this wave's fragments with their shard and slot."""
    seq_length, (buckets, bucket_offsets) = layout.sequence_length, bucket_starts.value
    for batch in batches:
        doc_starts = (
            bucket_offsets[np.searchsorted(buckets, batch["bucket"].to_numpy())]
            + batch["offset"].to_numpy()
        )
        doc_ends = doc_starts + batch["size"].to_numpy()
        n_fragments = (doc_ends - 1) // seq_length - doc_starts // seq_length + 1
        doc_indices = np.repeat(np.arange(len(n_fragments)), n_fragments)
        sequences = concat_ranges(doc_starts // seq_length, n_fragments)
        starts = np.maximum(doc_starts[doc_indices], sequences * seq_length)
        sizes = np.minimum(doc_ends[doc_indices], (sequences + 1) * seq_length) - starts
        slots = layout.permutation.forward(sequences)
        shards = (slots // layout.shard_sequences).astype(np.int32)
        tokens = to_binary(
            from_binary(batch["tokens"], layout.dtype), np.append(0, np.cumsum(sizes))
        )
        fields = {
            "shard": shards,
            "slot": slots,
            "sequence": sequences,
            "start": starts,
        }
        fragments = pa.record_batch(
            fields | {"doc_id": batch["doc_id"].take(doc_indices), "tokens": tokens}
        )
        yield fragments.filter(shards % waves == wave)


def _write_shard_files(
    layout: ShardLayout, path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream sorted fragments into shards. Each shard is written to a temporary file and renamed once complete."""
    fs, root = _resolve_file_system(path)
    padding = np.array(layout.end_token, layout.dtype).tobytes()
    fragments = (fragment for batch in batches for fragment in batch.to_pylist())
    for shard, shard_fragments in groupby(fragments, itemgetter("shard")):
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        index_rows = []
        with fs.open_output_stream(temp_path, buffer_size=2**20) as file:
            for (slot, sequence), slot_fragments in groupby(
                shard_fragments, itemgetter("slot", "sequence")
            ):
                doc_ids, parts = zip(
                    *map(itemgetter("doc_id", "tokens"), slot_fragments)
                )
                n_tokens = sum(map(len, parts)) // len(padding)
                record = b"".join(
                    [*parts, padding * (layout.sequence_length - n_tokens)]
                )
                file.write(record)
                index_rows.append(
                    (
                        slot,
                        shard,
                        len(index_rows) * len(record),
                        sequence,
                        n_tokens,
                        zlib.crc32(record),
                        doc_ids,
                    )
                )
        fs.move(temp_path, _shard_path(root, shard))
        yield pa.record_batch(list(map(list, zip(*index_rows))), _INDEX)
