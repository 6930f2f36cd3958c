"""Store token ids in raw binary shards, with an index that retrieves any document in three small reads.

    shard-00000.bin   raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise
    index-00000.mph   the pilots of a minimal perfect hash, then one `RECORD_DTYPE` record per key in slot order
    manifest.json     the token id dtype, shard start offsets and key count per index partition; written last

Documents are sorted by `doc_id` across shards. A document's key is its id plus `repeat`, the number of earlier rows
with the same id. The index does not store keys: each key hashes to one record, whose fingerprint verifies the match.
Tasks read and write the files directly, so the folder must be accessible through `pyarrow.fs` on every executor.
"""

import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, xxhash64
from tokenizers import Tokenizer

from tillhouse.llm import perfect_hash
from tillhouse.llm.arrays import slice_by_weight, start_offsets, rebatch_by_text_size
from tillhouse.llm.byte_bpe import Encoder, read_definition
from tillhouse.llm.documents import semi_join_keys, replicate_rows, text_or_empty
from tillhouse.llm.perfect_hash import PILOT
from tillhouse.llm.worker_memory import resident
from tillhouse.operators.ordering import RunningSum, with_running_sums
from tillhouse.task_files import TaskFiles
from tillhouse.workers import distribute_library
from tillhouse.workspace import checkpointed

MANIFEST = "manifest.json"
# Offsets and lengths are in tokens, and offsets are shard-relative. An id's first record counts its duplicates.
RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i4"),
        ("offset", "<i8"),
        ("length", "<i8"),
        ("repeats", "<i8"),
    ]
)
_RECORD_SCHEMA = "shard int, offset long, length long, repeats long"

# The manifest stores one number per shard and index partition. These limits keep it to a few megabytes.
MAX_SHARDS = MAX_INDEX_PARTS = 100_000
_TOKEN_IDS_PER_BATCH = 4 * 2**20
# The encoder looks up each distinct word once per batch, so larger batches need fewer lookups.
_ENCODE_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class TokenStore:
    """A reader for a fully written token store. Create one with `write_token_store` or `TokenStore.open`."""

    folder: str
    id_type: str
    shard_starts: list[int]
    part_sizes: list[int]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        with TaskFiles(folder).reading(MANIFEST) as manifest:
            return cls(**{**json.loads(manifest.read()), "folder": folder})

    def get(self, doc_id: int | str | None, repeat: int = 0) -> np.ndarray | None:
        """Return a document's token ids including the end id, or None if absent. Runs without Spark, for data loaders."""
        bucket_hash, fingerprint = _hash_keys(
            [None if doc_id is None else str(doc_id)], [repeat]
        )
        record = self._records(
            int(bucket_hash[0] % len(self.part_sizes)), bucket_hash, fingerprint
        )[0]
        if not record["length"]:
            return None
        with TaskFiles(self.folder).reading(_shard_name(record["shard"])) as shard:
            return _read_item_range(
                shard, np.dtype(self.id_type), record["offset"], record["length"]
            )

    def fetch(self, requested_ids: DataFrame) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` once for each stored document matching `requested_ids`.

        `start` is the global token offset across all shards, and `ids` holds raw bytes of `id_type`.
        """
        return self._read(requested_ids, "ids binary", lambda payload: payload)

    def checksums(self, requested_ids: DataFrame) -> DataFrame:
        """Like `fetch`, but return `ids_crc32` instead of `ids`. The checksum is always computed over 32-bit ids."""
        return self._read(
            requested_ids,
            "ids_crc32 long",
            lambda payload: zlib.crc32(
                np.frombuffer(payload, self.id_type).astype("<u4")
            ),
        )

    def _read(
        self,
        requested_ids: DataFrame,
        value_ddl: str,
        convert: Callable[[bytes], bytes | int],
    ) -> DataFrame:
        """Read documents, sorting requests by index partition and then by shard offset so each task opens few files."""
        distribute_library(requested_ids.sparkSession)
        doc_ids = requested_ids.select("doc_id").distinct()
        doc_id_ddl = f"doc_id {doc_ids.dtypes[0][1]}"

        def locate(keys: DataFrame, repeat: Column) -> DataFrame:
            return checkpointed(
                keys.select(
                    "doc_id",
                    col("doc_id").cast("string").alias("key"),
                    repeat.alias("repeat"),
                )
                .mapInArrow(_with_hashes, f"{doc_id_ddl}, place long, fingerprint long")
                .withColumn("part", col("place") % len(self.part_sizes))
                .orderBy("part", "place")
                .mapInArrow(self._locate, f"{doc_id_ddl}, {_RECORD_SCHEMA}")
            )

        locations = locate(doc_ids, lit(0))
        duplicated = locations.filter(col("repeats") > 0)
        if not duplicated.isEmpty():
            locations = locations.union(
                locate(
                    replicate_rows(duplicated, col("repeats"), "number"),
                    col("number") + 1,
                )
            )
        return locations.orderBy("shard", "offset").mapInArrow(
            lambda batches: self._load(batches, convert),
            f"{doc_id_ddl}, start long, n_tokens long, {value_ddl}",
        )

    def _records(
        self, part: int, bucket_hashes: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        """Look up records in one index partition. Missing keys get a length of 0."""
        num_keys = self.part_sizes[part]
        if not num_keys:
            return np.zeros(len(bucket_hashes), RECORD_DTYPE)
        header_bytes = perfect_hash.bucket_count(num_keys) * PILOT.itemsize
        with TaskFiles(self.folder).reading(_index_name(part)) as index:
            pilots = _read_items_at(
                index, PILOT, perfect_hash.compute_buckets(bucket_hashes, num_keys)
            )
            records = _read_items_at(
                index,
                RECORD_DTYPE,
                perfect_hash.compute_slots(fingerprints, pilots, num_keys),
                header_bytes,
            )
        records["length"][records["fingerprint"] != fingerprints] = 0
        return records

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, keys in _split_batches_by_column(batches, "part"):
            records = self._records(
                part, _to_uint64(keys["place"]), _to_uint64(keys["fingerprint"])
            )
            columns = {name: records[name].copy() for name in RECORD_DTYPE.names[1:]}
            yield pa.record_batch({"doc_id": keys["doc_id"], **columns}).filter(
                records["length"] > 0
            )

    def _load(
        self, batches: Iterator[pa.RecordBatch], convert: Callable
    ) -> Iterator[pa.RecordBatch]:
        itemsize = np.dtype(self.id_type).itemsize
        for shard_id, batch in _split_batches_by_column(batches, "shard"):
            with TaskFiles(self.folder).reading(_shard_name(shard_id)) as shard:
                for rows in slice_by_weight(
                    batch["length"].to_numpy(), _TOKEN_IDS_PER_BATCH
                ):
                    offsets, lengths = (
                        batch["offset"][rows].to_numpy(),
                        batch["length"][rows].to_numpy(),
                    )
                    payloads = map(
                        shard.read_at,
                        (lengths * itemsize).tolist(),
                        (offsets * itemsize).tolist(),
                    )
                    values = pa.array([convert(payload) for payload in payloads])
                    columns = [
                        batch["doc_id"][rows],
                        offsets + self.shard_starts[shard_id],
                        lengths,
                        values,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "value"]
                    )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    keys_per_part: int = 500_000,
) -> TokenStore:
    """Tokenize all documents into a new store, appending `end_id` to each. A completed store is never overwritten.

    Writes one shard per shuffle partition. A null or empty text is stored as just the end id. Rows with a duplicate
    `doc_id` are stored as separate, adjacent documents, ordered by text hash. A null id is a valid key and sorts
    first. Other columns are ignored, and empty input produces an empty store.
    """
    if TaskFiles(folder).exists(MANIFEST):
        raise FileExistsError(f"{folder} already holds a token store")
    definition = read_definition(tokenizer_file)
    if not 0 <= end_id < 2**32:
        raise ValueError("The end id must fit 32 bits without a sign")
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else "<u4"
    )
    distribute_library(docs.sparkSession)

    entries = checkpointed(_write_shards(docs, folder, definition, end_id, id_type))
    shard_stats = (
        entries.groupBy("shard")
        .agg(F.sum("length").alias("ids"), F.count("*").alias("documents"))
        .collect()
    )
    shard_sizes = {row.shard: row.ids for row in shard_stats}
    shard_starts = list(
        accumulate(
            (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
            initial=0,
        )
    )

    # Use at least one index partition per shard, so indexing has the same parallelism as encoding.
    min_parts = -(-sum(row.documents for row in shard_stats) // keys_per_part)
    num_parts = min(max(min_parts, len(shard_starts)), MAX_INDEX_PARTS)
    store = TokenStore(
        folder, id_type, shard_starts, _write_index(entries, folder, num_parts)
    )
    with TaskFiles(folder).writing(MANIFEST) as manifest:
        manifest.write(json.dumps(asdict(store)).encode())
    return store


def _write_shards(
    docs: DataFrame, folder: str, definition: str, end_id: int, id_type: str
) -> DataFrame:
    """Write one shard per `doc_id` range and return each document's location. Task retries are idempotent."""
    spark = docs.sparkSession
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = rebatch_by_text_size(batches, _ENCODE_BATCH_BYTES)
        tokens_written = 0
        first_batch = next(batches, None)
        if first_batch is None:
            return
        with TaskFiles(folder).writing(
            _shard_name(first_batch["shard"][0].as_py())
        ) as shard:
            for batch in chain([first_batch], batches):
                ids, counts = resident(Encoder, broadcast_definition.value).encode(
                    batch["text"]
                )
                shard.write(np.insert(ids.astype(id_type), np.cumsum(counts), end_id))
                entries = {
                    "shard": batch["shard"],
                    "offset": tokens_written + start_offsets(counts + 1),
                    "length": counts + 1,
                }
                yield pa.record_batch({**entries, "key": batch["key"]})
                tokens_written += len(ids) + len(counts)

    # Including the text hash and source partition lets a skewed id spread across several shards.
    sort_cols = ["doc_id", "content", "origin"]
    num_partitions_arg = (
        [MAX_SHARDS]
        if int(spark.conf.get("spark.sql.shuffle.partitions")) > MAX_SHARDS
        else []
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumns({"content": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*num_partitions_arg, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            col("doc_id").cast("string").alias("key"),
            "text",
            spark_partition_id().alias("shard"),
        )
        .mapInArrow(write_shard, "shard int, offset long, length long, key string")
    )


def _number_duplicate_ids(entries: DataFrame) -> DataFrame:
    """Add a `repeat` index to each entry and a `repeats` count to each id's first. Only duplicate ids are sorted."""
    location_cols = ["shard", "offset", "length"]
    join_key = struct("key")
    first_entries = checkpointed(
        entries.groupBy("key").agg(
            F.min(struct(location_cols)).alias("first"),
            (F.count("*") - 1).alias("repeats"),
        )
    )
    duplicates = semi_join_keys(
        entries,
        join_key,
        first_entries.filter(col("repeats") > 0).select(join_key.alias("key")),
    )
    numbered = with_running_sums(
        duplicates,
        list(map(col, ["key", *location_cols])),
        number=RunningSum(within=("key",)),
    )
    later_entries = numbered.filter(col("number") > 1).select(
        "key", col("number") - 1, *location_cols, lit(0)
    )
    return first_entries.select(
        "key", lit(0).alias("repeat"), "first.*", "repeats"
    ).union(later_entries)


def _write_index(entries: DataFrame, folder: str, num_parts: int) -> list[int]:
    """Write one minimal perfect hash per index partition and return each partition's key count."""

    def write_part(keys: pa.Table) -> pa.Table:
        bucket_hashes = _to_uint64(keys["place"])
        fingerprints = _to_uint64(keys["fingerprint"])
        pilots = perfect_hash.find_pilots(bucket_hashes, fingerprints)
        slots = perfect_hash.compute_slots(
            fingerprints,
            pilots[perfect_hash.compute_buckets(bucket_hashes, len(keys))],
            len(keys),
        )
        records = np.empty(len(keys), RECORD_DTYPE)
        for field in RECORD_DTYPE.names:
            records[field][slots] = keys[field].to_numpy()
        with TaskFiles(folder).writing(_index_name(keys["part"][0].as_py())) as index:
            index.write(pilots.tobytes() + records.tobytes())
        return pa.table({"part": keys["part"][:1], "keys": [len(keys)]})

    part_sizes = dict(
        _number_duplicate_ids(entries)
        .mapInArrow(_with_hashes, f"{_RECORD_SCHEMA}, place long, fingerprint long")
        .withColumn("part", col("place") % num_parts)
        .groupBy("part")
        .applyInArrow(write_part, "part long, keys long")
        .collect()
    )
    return [part_sizes.get(part, 0) for part in range(num_parts)]


def _hash_keys(
    doc_ids: list[str | None], repeats: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's bucket hash (`place`, 63 bits so it is non-negative in Spark) and 64-bit fingerprint."""
    encoded_ids = (b"\xff" if doc_id is None else doc_id.encode() for doc_id in doc_ids)
    digest_halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, encoded_ids, repeats)), "<u8"
    )
    return digest_halves[0::2] >> 1, digest_halves[1::2].copy()


def _with_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hash_arrays = _hash_keys(batch["key"].to_pylist(), batch["repeat"].to_pylist())
        bucket_hash, fingerprint = (
            pa.array(hashes.view(np.int64)) for hashes in hash_arrays
        )
        passthrough = batch.drop_columns(["key", "repeat"])
        yield passthrough.append_column("place", bucket_hash).append_column(
            "fingerprint", fingerprint
        )


def _split_batches_by_column(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield `(value, slice)` for each run of equal `column` values within each batch."""
    for batch in batches:
        runs, start = pc.run_end_encode(batch[column]), 0
        for value, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            yield value, batch[start:end]
            start = end


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:05}.bin"


def _index_name(part: int) -> str:
    return f"index-{part:05}.mph"


def _read_item_range(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(count * dtype.itemsize, start * dtype.itemsize), dtype
    )


def _read_items_at(
    file: pa.NativeFile, dtype: np.dtype, indices: np.ndarray, header_bytes: int = 0
) -> np.ndarray:
    """Read the items at `indices` from an array in a file. Nearby items are coalesced into one cheaper read."""
    start, span = indices.min(), np.ptp(indices) + 1
    if span <= 1024 * len(indices):
        return np.frombuffer(
            file.read_at(span * dtype.itemsize, header_bytes + start * dtype.itemsize),
            dtype,
        )[indices - start]
    buffers = [
        file.read_at(dtype.itemsize, header_bytes + index * dtype.itemsize)
        for index in indices.tolist()
    ]
    return np.frombuffer(bytearray().join(buffers), dtype)
