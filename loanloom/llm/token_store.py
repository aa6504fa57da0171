"""Store token ids in raw binary shards, with constant-time lookup by document id.

A store is a directory on a file system that PyArrow can access from every executor::

    shards/000000.bin   raw little-endian token ids, in ascending doc_id order
    index/000000.mph    key count, displacements of a minimal perfect hash, one slot per key
    records/            location of each row, as Parquet
    store.json          token id dtype and number of index partitions; written last

A lookup reads one displacement and one slot from one index partition, regardless of store size.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, min_by, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.errors import InputError
from loanloom.llm.documents import select_texts
from loanloom.llm.perfect_hash import (
    DISPLACEMENT_DTYPE,
    bucket_count,
    compute_buckets,
    build_displacements,
    compute_fingerprints,
    compute_slots,
)
from loanloom.llm.scratch import working_space
from loanloom.llm.tokenizing import (
    ID_TYPE,
    encode_texts,
    library_encoder,
    load_tokenizer,
    read_tokenizer_json,
)
from loanloom.llm.words import (
    MAX_BATCH_BYTES,
    WordCache,
    cache_per_worker,
    slice_batches,
)
from loanloom.sources import storage

# Offsets are in tokens: ``offset`` is relative to the shard, ``start`` to the whole store.
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens", "start")
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *((name, "<i8") for name in _LOCATION_COLUMNS)]
)
_COUNT_DTYPE = np.dtype("<i8")


def write_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    keys_per_part: int = 16_384,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id`` and write the ids to a new store at ``path``.

    A null or empty text is stored as just the end id, and an empty input produces an empty store.
    Rows with a duplicate id are all stored contiguously, and the index points to the first. Rows
    with a null id are stored last and are not indexed.
    """
    spark = docs.sparkSession
    if storage.exists(spark, path):
        raise InputError(f"{path} exists already")
    path = storage.qualify_path(spark, path)
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    id_type = (
        "<u2"
        if max(end_id, *load_tokenizer(tokenizer_json).get_vocab().values()) < 2**16
        else "<u4"
    )
    get_encoder = cache_per_worker(spark, library_encoder, tokenizer_json)
    with working_space(spark):
        locations = _write_shards(
            select_texts(docs), path, get_encoder, end_id, id_type
        )
        _with_global_offsets(storage.materialize(locations, "records")).write.parquet(
            f"{path}/records"
        )
        records = spark.read.parquet(f"{path}/records")
        store = TokenStore(path, id_type, records.count() // keys_per_part + 1)
        store._write_index(records)
    metadata = {"id_type": id_type, "index_parts": store.index_parts}
    storage.write_text(spark, f"{path}/store.json", json.dumps(metadata))
    return store


@dataclass(frozen=True)
class TokenStore:
    path: str
    id_type: str
    index_parts: int

    @classmethod
    def open(cls, path: str) -> TokenStore:
        """Open a fully written store from an absolute path or a URI."""
        with _open_input_file(f"{path}/store.json") as file:
            return cls(path, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Needs four small reads and no Spark session."""
        partition_id = zlib.crc32(str(doc_id).encode()) % self.index_parts
        with _open_input_file(self._index_file(partition_id)) as file:
            _, slots = _probe_index(file, np.array([doc_id]))
        if not len(slots):
            return None
        with _open_input_file(_shard_path(self.path, slots[0]["shard"])) as file:
            return self._payload(
                file, int(slots[0]["offset"]), int(slots[0]["n_tokens"])
            )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each distinct key found."""

        def lookup_locations(partition_keys: pa.Table) -> pa.Table:
            with _open_input_file(
                self._index_file(partition_keys["part"][0].as_py())
            ) as file:
                matched_ids, slots = _probe_index(
                    file, partition_keys["doc_id"].to_numpy()
                )
            return pa.table(
                {
                    "doc_id": matched_ids,
                    **{name: slots[name] for name in _LOCATION_COLUMNS},
                }
            )

        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        schema = ", ".join(f"{name} long" for name in ("doc_id", *_LOCATION_COLUMNS))
        grouped_keys = distinct_keys.withColumn("part", self._part()).groupBy("part")
        return self._read(grouped_keys.applyInArrow(lookup_locations, schema))

    def scan(self, spark: SparkSession) -> DataFrame:
        """Return all stored rows, including unindexed ones, with the same schema as ``fetch``."""
        return self._read(spark.read.parquet(f"{self.path}/records"))

    def _part(self) -> Column:
        return crc32(col("doc_id").cast("string")) % self.index_parts

    def _index_file(self, partition_id: int) -> str:
        return f"{self.path}/index/{partition_id:06d}.mph"

    def _payload(self, file: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        raw = file.read_at(count * itemsize, offset * itemsize)
        return np.frombuffer(raw, self.id_type, count).astype(ID_TYPE)

    def _write_index(self, records: DataFrame) -> None:
        def write_partition(partition: pa.Table, keys: pa.Table) -> pa.Table:
            num_keys = keys.num_rows
            fingerprints = compute_fingerprints(keys["doc_id"].to_numpy())
            displacements = build_displacements(fingerprints)
            slots = np.zeros(num_keys, _SLOT_DTYPE)
            slot_indices = compute_slots(
                fingerprints,
                displacements[compute_buckets(fingerprints, num_keys)],
                num_keys,
            )
            slots["fingerprint"][slot_indices] = fingerprints
            for name in _LOCATION_COLUMNS:
                slots[name][slot_indices] = keys[name].to_numpy()
            with _atomic_write(self._index_file(partition["part"][0].as_py())) as file:
                for block in (np.array([num_keys], _COUNT_DTYPE), displacements, slots):
                    file.write(block.tobytes())
            return partition

        first_records = (
            records.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(*(min_by(name, "start").alias(name) for name in _LOCATION_COLUMNS))
            .withColumn("part", self._part())
        )
        partitions = (
            records.sparkSession.range(self.index_parts).toDF("part").groupBy("part")
        )
        written = partitions.cogroup(first_records.groupBy("part")).applyInArrow(
            write_partition, "part long"
        )
        written.write.format("noop").mode("append").save()

    def _read(self, places: DataFrame) -> DataFrame:
        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            locations = chain.from_iterable(batch.to_pylist() for batch in batches)
            for shard, records in groupby(locations, itemgetter("shard")):
                with _open_input_file(_shard_path(self.path, shard)) as file:
                    for _, chunk in groupby(
                        records, lambda r: 4 * r["offset"] // MAX_BATCH_BYTES
                    ):
                        rows = [
                            r
                            | {
                                "ids": self._payload(
                                    file, r["offset"], r["n_tokens"]
                                ).tobytes()
                            }
                            for r in chunk
                        ]
                        yield pa.RecordBatch.from_pylist(rows, schema)

        int_fields = dict.fromkeys(("doc_id", "start", "n_tokens"), pa.int64())
        schema = pa.schema(int_fields | {"ids": pa.binary()})
        sorted_locations = places.repartition("shard").sortWithinPartitions(
            "shard", "offset"
        )
        return sorted_locations.mapInArrow(read_batches, from_arrow_schema(schema))


def _write_shards(
    texts: DataFrame,
    path: str,
    get_encoder: Callable[[], WordCache],
    end_id: int,
    id_type: str,
) -> DataFrame:
    """Write one shard per ``doc_id`` range, shuffling texts as they are smaller than token ids."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with _atomic_write(_shard_path(path, shard)) as file:
            for batch in slice_batches(batches):
                ids = encode_texts(get_encoder(), batch["text"])
                offsets = ids.offsets.to_numpy().astype(np.int64)
                terminated_ids = np.insert(
                    ids.values.to_numpy().astype(id_type), offsets[1:], end_id
                )
                file.write(terminated_ids.tobytes())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(ids), shard),
                        "offset": tokens_written + offsets[:-1] + np.arange(len(ids)),
                        "n_tokens": np.diff(offsets) + 1,
                    }
                )
                tokens_written += len(terminated_ids)

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_texts.mapInArrow(
        write_shard, "doc_id long, shard long, offset long, n_tokens long"
    )


def _with_global_offsets(records: DataFrame) -> DataFrame:
    """Add each record's store-wide ``start`` offset.

    The window and the broadcast process one row per shard, bounded by the shuffle partition count.
    """
    shard_sizes = records.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    base_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_offsets = broadcast(shard_sizes.select("shard", base_offset.alias("base")))
    joined = records.join(shard_offsets, "shard").withColumn(
        "start", col("base") + col("offset")
    )
    return joined.select("doc_id", *_LOCATION_COLUMNS)


def _probe_index(
    index: pa.NativeFile, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys whose fingerprints match in an index partition, along with their slots."""

    def read_entries(
        base_offset: int, dtype: np.dtype, positions: np.ndarray
    ) -> np.ndarray:
        first = int(positions.min())
        last = int(positions.max())
        raw = index.read_at(
            (last - first + 1) * dtype.itemsize, base_offset + first * dtype.itemsize
        )
        return np.frombuffer(raw, dtype)[positions - first]

    num_keys = int(
        np.frombuffer(index.read_at(_COUNT_DTYPE.itemsize, 0), _COUNT_DTYPE)[0]
    )
    if not num_keys:
        return keys[:0], np.empty(0, _SLOT_DTYPE)
    fingerprints = compute_fingerprints(keys)
    displacements = read_entries(
        _COUNT_DTYPE.itemsize,
        DISPLACEMENT_DTYPE,
        compute_buckets(fingerprints, num_keys),
    )
    slots_offset = (
        _COUNT_DTYPE.itemsize + bucket_count(num_keys) * DISPLACEMENT_DTYPE.itemsize
    )
    slots = read_entries(
        slots_offset, _SLOT_DTYPE, compute_slots(fingerprints, displacements, num_keys)
    )
    is_match = slots["fingerprint"] == fingerprints
    return keys[is_match], slots[is_match]


def _shard_path(path: str, shard: int) -> str:
    return f"{path}/shards/{shard:06d}.bin"


def _resolve(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path.removeprefix("file:"))


def _open_input_file(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve(path)
    return fs.open_input_file(fs_path)


@contextmanager
def _atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file unique to this task attempt, then rename it to ``path``.

    All attempts of a task write identical bytes, so it does not matter which one commits.
    """
    fs, fs_path = _resolve(path)
    folder, _, name = fs_path.rpartition("/")
    fs.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    if fs.get_file_info(fs_path).type == FileType.NotFound:
        fs.move(temp_path, fs_path)
    else:
        fs.delete_file(temp_path)
