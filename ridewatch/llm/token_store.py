"""Token ids in flat binary shards, with a minimal perfect hash index for access by key.

A store is a folder:

* ``shards/``: files of nothing but ids, unsigned little-endian 16-bit numbers (32-bit if
  the vocabulary needs them), documents in ascending key order.
* ``documents/``: a Parquet table of where each document lies.
* ``index/``: a Parquet table of one row for each bucket of keys.  A bucket's displacements
  send each of its keys to a slot of its own, with no slot left over; a slot holds a
  fingerprint of its key, the shard, the place and the length.

Tasks write shards under names of their own, and only files named by rows of finished
tasks belong to the store, so a task that runs twice does no harm.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ridewatch.llm.arrays import mix, seeds, text_blocks
from ridewatch.llm.tokens import WordEncoder
from ridewatch.llm.work import own_columns

PLACES = "doc_id long, shard string, at long, n_tokens long"
INDEX = "bucket long, displacements array<int>, fingerprints array<int>, shards array<string>, shard array<int>, at array<long>, n_tokens array<long>"
#: Keys in a bucket of the index, on average, and in a group that shares one displacement.
BUCKET_KEYS, GROUP_KEYS = 2048, 4


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_store(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, shard_bytes: int = 32 << 20) -> None:
    """Encodes every document (doc_id, text), appends ``end_id`` and writes a store at ``path``, which must be new.

    A null or empty text is the end id alone.  Keys should be unique: of rows that share
    one, all are written, and the index finds one of them.
    """
    spark = documents.sparkSession
    documents = own_columns(documents, "doc_id", "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = documents.repartitionByRange(int(size // shard_bytes) + 1, "doc_id").sortWithinPartitions("doc_id")

    sent = spark.sparkContext.broadcast(WordEncoder(tokenizer_file))

    def write(batches):
        encoder = sent.value
        wide = encoder.vocabulary_size > 1 << 16
        end, dtype, at = end_id.to_bytes(4, "little"), "<u4" if wide else "<u2", 0
        name = f"{uuid.uuid4().hex}.{'u32' if wide else 'u16'}"
        system, folder = _open(f"{path}/shards")
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{name}") as out:
            for b in batches:
                for first, stop, data, offsets in text_blocks(b.column(1)):
                    raw = data.tobytes()
                    ids = [x + end for x in encoder.encode([raw[i:j] for i, j in zip(offsets[:-1], offsets[1:])])]
                    out.write(np.frombuffer(b"".join(ids), "<u4").astype(dtype).tobytes())
                    sizes = np.array([len(x) // 4 for x in ids], np.int64)
                    places = at + np.cumsum(sizes) - sizes
                    at += int(sizes.sum())
                    yield pa.RecordBatch.from_arrays(
                        [b.column(0).slice(first, stop - first), pa.array([name] * len(ids)), pa.array(places), pa.array(sizes)],
                        ["doc_id", "shard", "at", "n_tokens"],
                    )

    ordered.mapInArrow(write, PLACES).write.parquet(f"{path}/documents")
    places = spark.read.schema(PLACES).parquet(f"{path}/documents")
    buckets = places.count() // BUCKET_KEYS + 1
    keyed = places.dropDuplicates(["doc_id"]).withColumn("bucket", _bucket(buckets))
    keyed.groupBy("bucket").applyInArrow(_index_bucket, INDEX).write.parquet(f"{path}/index")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(buckets))


def _slots(keys: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (mix(keys.view(np.uint64) + seeds(1, 8)[0] * displacement.astype(np.uint64)) % np.uint64(n)).astype(np.int64)


def _groups(keys: np.ndarray, n: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ seeds(1, 9)[0]) % np.uint64(n // GROUP_KEYS + 1)).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ seeds(1, 10)[0]) >> np.uint64(33)).astype(np.int32)


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """A displacement for each group of keys, with which ``_slots`` is a bijection onto 0 to n - 1.

    Large groups choose first; each takes the least displacement that hits free slots only.
    """
    n = len(keys)
    groups, free = defaultdict(list), np.ones(n, bool)
    for i, g in enumerate(_groups(keys, n)):
        groups[g].append(i)
    out = np.zeros(n // GROUP_KEYS + 1, np.int32)
    for g, members in sorted(groups.items(), key=lambda x: -len(x[1])):
        own, base, width = keys[members][:, None], 0, 16
        while True:
            tried = np.arange(base, base + width)
            slots = _slots(own, tried, n)
            good = free[slots].all(axis=0)
            if len(own) > 1:
                good &= (np.diff(np.sort(slots, axis=0), axis=0) > 0).all(axis=0)
            if good.any():
                first = int(np.argmax(good))
                out[g] = base + first
                free[slots[:, first]] = False
                break
            base, width = base + width, min(2 * width, 1024)
    return out


def _index_bucket(table: pa.Table) -> pa.Table:
    keys = table.column("doc_id").to_numpy()
    displacements = perfect_hash(keys)
    order = np.argsort(_slots(keys, displacements[_groups(keys, len(keys))], len(keys)))
    table = table.take(pa.array(order))
    shards = table.column("shard").combine_chunks().dictionary_encode()
    row = {
        "bucket": table.column("bucket")[0].as_py(), "displacements": displacements, "fingerprints": _fingerprints(keys[order]),
        "shards": shards.dictionary.to_pylist(), "shard": shards.indices.to_numpy().astype(np.int32),
        "at": table.column("at").to_numpy(), "n_tokens": table.column("n_tokens").to_numpy(),
    }
    kinds = {"displacements": pa.int32(), "fingerprints": pa.int32(), "shards": pa.string(), "shard": pa.int32(), "at": pa.int64(), "n_tokens": pa.int64()}
    return pa.table({k: pa.array([v], pa.list_(kinds[k])) if k in kinds else pa.array([v], pa.int64()) for k, v in row.items()})


def locate(keys: DataFrame, path: str) -> DataFrame:
    """(doc_id, shard, at, n_tokens) of each key that the store's index holds, in constant time for each."""
    spark = keys.sparkSession
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    buckets = spark.read.schema(PLACES).parquet(f"{path}/documents").count() // BUCKET_KEYS + 1

    def look_up(asked: pa.Table, row: pa.Table) -> pa.Table:
        own = asked.column("doc_id").to_numpy()
        if not row.num_rows or not len(own):
            return pa.table({c.split()[0]: pa.array([], t) for c, t in zip(PLACES.split(", "), (pa.int64(), pa.string(), pa.int64(), pa.int64()))})
        get = lambda c: row.column(c)[0].values
        prints = get("fingerprints").to_numpy()
        slots = _slots(own, get("displacements").to_numpy()[_groups(own, len(prints))], len(prints))
        found = prints[slots] == _fingerprints(own)
        own, slots = own[found], pa.array(slots[found])
        names = get("shards").take(get("shard").take(slots))
        return pa.table({"doc_id": own, "shard": names, "at": get("at").take(slots), "n_tokens": get("n_tokens").take(slots)})

    asked = own_columns(keys, "doc_id").where("doc_id is not null").withColumn("bucket", _bucket(buckets))
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(look_up, PLACES)


def read_documents(keys: DataFrame, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each key, read from the shards.

    ``start``: ids of all documents before it in the store.  ``ids``: little-endian unsigned
    32-bit numbers, the end id last.  Keys that the store lacks have no row.
    """
    spark = keys.sparkSession
    places = spark.read.schema(PLACES).parquet(f"{path}/documents")
    shards = places.groupBy("shard").agg(F.min("doc_id").alias("low"), F.sum("n_tokens").alias("size"))  # one row for each file
    before = F.sum("size").over(Window.orderBy("low", "shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    found = locate(keys, path).join(shards, "shard").repartition("shard", F.floor(F.col("at") / (1 << 22))).sortWithinPartitions("shard", "at")

    def read(batches):
        system, folder = _open(f"{path}/shards")
        name, file = None, None
        for b in batches:
            rows = b.to_pydict()
            for at in range(0, b.num_rows, 256):
                ids = []
                for shard, place, n in zip(*(rows[c][at : at + 256] for c in ("shard", "at", "n_tokens"))):
                    if shard != name:
                        name, file = shard, system.open_input_file(f"{folder}/{shard}")
                    width = 4 if name.endswith("u32") else 2
                    ids.append(np.frombuffer(file.read_at(n * width, place * width), f"<u{width}").astype("<u4").tobytes())
                part = b.slice(at, len(ids))
                start = pa.array(part.column("before").to_numpy() + part.column("at").to_numpy())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), start, part.column("n_tokens"), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return found.select("doc_id", "shard", "at", "n_tokens", "before").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def new_store(spark: SparkSession, documents: DataFrame, path: str, tokenizer_file: str) -> DataFrame:
    """Writes a store and reads every document back from it by its key."""
    write_store(documents, path, tokenizer_file)
    return read_documents(documents, path)
