"""Token ids in length-delimited binary record files with an offset index.

A file is a run of records in the common TFRecord framing: the payload's
length (8 bytes), the masked CRC-32C of those 8 bytes, the payload, and the
masked CRC-32C of the payload; all numbers are little-endian. A payload holds
the document's id (8 bytes; the lowest 64-bit integer stands for null) and its token ids,
2 bytes each if the vocabulary has at most 65,536 entries and else 4.

The index, a Parquet table beside the files, has a row for each record: its
document, file, byte offset, length and number of tokens. Only files named in
the index belong to the data: a task that is run again writes a file of its
own, and the index names the one whose task finished.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.storage import id_bounds, new_folder, range_number, read_documents, shuffle_partitions
from civicflow.llm.tokens import encoder
from civicflow.llm.words import small_batches

NULL_ID = np.iinfo(np.int64).min
BLOCK = 512  # bytes whose checksum is computed side by side

INDEX = "doc_id bigint, part int, file string, offset bigint, payload_bytes bigint, n_tokens bigint, token_bytes int"
RECORD = "doc_id bigint, part int, start_in_file bigint, n_tokens bigint, token_bytes int, ids binary"


def _crc_tables() -> np.ndarray:
    """tables[k][b]: CRC-32C register after byte b and k zero bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1)
    tables = [table]
    for _ in range(BLOCK + 3):
        tables.append((tables[-1] >> 8) ^ table[tables[-1] & 0xFF])
    return np.array(tables)


TABLES = _crc_tables()


def masked_crc32c(payloads: list[bytes], block: int = BLOCK) -> np.ndarray:
    """The masked CRC-32C of each payload (of 4 bytes or more).

    Payloads are cut into blocks counted from their end, whose checksums are
    looked up together and then joined from first to last."""
    sizes = np.array([len(p) for p in payloads])
    blocks = -(-sizes // block)
    first = np.concatenate([[0], np.cumsum(blocks)])
    padded = np.zeros(first[-1] * block, np.uint8)  # leading zeros leave a zero register as it is
    for payload, size, end in zip(payloads, sizes, first[1:] * block):
        padded[end - size : end] = np.frombuffer(payload, np.uint8)
        padded[end - size : end - size + 4] ^= 0xFF  # the register starts as all ones
    columns = np.ascontiguousarray(padded.reshape(-1, block).T)
    own = np.zeros(first[-1], np.uint32)
    for k in range(block):
        own ^= TABLES[block - 1 - k][columns[k]]
    crc = np.zeros(len(payloads), np.uint32)
    for k in range(int(blocks.max(initial=0))):
        at = np.flatnonzero(blocks > k)
        old, shifted = crc[at], np.zeros(len(at), np.uint32)
        for byte in range(4):
            shifted ^= TABLES[block - 1 - byte][(old >> np.uint32(8 * byte)) & np.uint32(0xFF)]
        crc[at] = shifted ^ own[first[at] + k]
    crc = ~crc
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def _framed(payloads: list[bytes]) -> list[bytes]:
    lengths = [len(p).to_bytes(8, "little") for p in payloads]
    crcs = masked_crc32c(lengths, block=8), masked_crc32c(payloads)
    return [b"".join((n, a.tobytes(), p, b.tobytes())) for n, a, p, b in zip(lengths, crcs[0], payloads, crcs[1])]


def write_records(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, keeps_spaces: bool = True, files: int | None = None
) -> DataFrame:
    """Writes every document's token ids, `end_id` after each, in ascending
    doc_id order over all files, and returns the stored index.

    docs: needs doc_id and text; other columns are ignored. A null or empty
    text gives the end id alone, a null doc_id comes first, and rows that
    repeat an id follow each other by text. Without rows there are no files
    and an empty index. folder: a new folder in a store that pyarrow can write
    (local, HDFS, S3, GCS). files: how many; by default one for each shuffle
    partition."""
    spark = docs.sparkSession
    files = files or shuffle_partitions(spark)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        tokens = encoder(tokenizer, keeps_spaces)
        end = np.array([end_id], tokens.dtype).tobytes()
        name, out, offset = f"{uuid.uuid4().hex}.tfrecord", None, 0
        for batch in small_batches(batches):
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}")
            ids = batch["doc_id"].fill_null(NULL_ID).to_numpy()
            payloads = [i.tobytes() + x + end for i, x in zip(ids, tokens.encode(batch["text"].to_pylist()))]
            frames = _framed(payloads)
            out.write(b"".join(frames))
            ends = offset + np.cumsum([len(x) for x in frames])
            sizes = np.array([len(x) for x in payloads])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["part"],
                    pa.array([name] * len(ids)),
                    pa.array(ends - sizes - 16),
                    pa.array(sizes),
                    pa.array((sizes - 8) // tokens.dtype.itemsize),
                    pa.array([tokens.dtype.itemsize] * len(ids), pa.int32()),
                ],
                names=["doc_id", "part", "file", "offset", "payload_bytes", "n_tokens", "token_bytes"],
            )
            offset = int(ends[-1])
        if out is not None:
            out.close()

    index = (
        docs.withColumn("part", range_number(id_bounds(docs, files)))
        .repartitionById(files, F.col("part"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, INDEX)
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _records(read: Iterator[tuple[dict, bytes]], batch_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Record rows from (file or index row, frame) pairs, checked many at a
    time; a damaged frame raises."""
    held, size = [], 0
    for pair in read:
        held.append(pair)
        size += len(pair[1])
        if size >= batch_bytes:
            yield _checked(held)
            held, size = [], 0
    if held:
        yield _checked(held)


def _checked(held: list[tuple[dict, bytes]]) -> pa.RecordBatch:
    payloads = [frame[12:-4] for _, frame in held]
    if min(map(len, payloads)) < 8 or _framed(payloads) != [frame for _, frame in held]:
        raise ValueError("a record's length or checksum does not fit its content")
    ids = [int.from_bytes(p[:8], "little", signed=True) for p in payloads]
    widths = [row["token_bytes"] for row, _ in held]
    columns = [
        pa.array([None if i == NULL_ID else i for i in ids], pa.int64()),
        pa.array([row["part"] for row, _ in held], pa.int32()),
        pa.array([row.get("start") for row, _ in held], pa.int64()),
        pa.array([(len(p) - 8) // w for p, w in zip(payloads, widths)], pa.int64()),
        pa.array(widths, pa.int32()),
        pa.array([p[8:] for p in payloads], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in RECORD.split(", ")])


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in file order, one task reading a file from its start to
    its end. A record whose length or checksum does not fit raises.
    start_in_file: tokens in the records before it in its file."""
    files = read_index(spark, folder).select("part", "file", "token_bytes").distinct()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                start = 0
                with store.open_input_stream(f"{root}/{file['file']}", buffer_size=4 << 20) as data:
                    while head := data.read(12):
                        size = int.from_bytes(head[:8], "little")
                        yield file | {"start": start}, head + data.read(size + 4)
                        start += (size - 8) // file["token_bytes"]

    return files.repartition(max(1, files.count()), "part").mapInArrow(lambda b: _records(frames(b)), RECORD)


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Every record once, in an order drawn anew for each seed: the index is
    shuffled and each record is then read at its own offset, so start_in_file
    is null."""
    index = read_index(spark, folder).withColumn("draw", F.xxhash64(F.lit(seed), "file", "offset"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
        store, root = fs.FileSystem.from_uri(folder)
        files: dict[str, pa.NativeFile] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] not in files:
                    if len(files) >= 256:
                        files.pop(next(iter(files))).close()
                    files[row["file"]] = store.open_input_file(f"{root}/{row['file']}")
                yield row, files[row["file"]].read_at(row["payload_bytes"] + 16, row["offset"])

    ordered = index.repartition(shuffle_partitions(spark), "draw").sortWithinPartitions("draw")
    return ordered.mapInArrow(lambda b: _records(frames(b)), RECORD)


def token_record_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token records and reads the files back.

    One row per document: doc_id, start (ids of all documents before it),
    n_tokens (with the end id 2) and ids_crc32, the CRC-32 of its ids as
    little-endian unsigned 32-bit integers."""
    folder = new_folder(spark, "token-records")
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    write_records(read_documents(spark, tables_dir), folder, tokenizer, end_id=2)
    return record_digests(read_records(spark, folder), read_index(spark, folder))


def record_digests(records: DataFrame, index: DataFrame) -> DataFrame:
    """Position, length and checksum of each record in the whole stream."""
    # one row per file: where each file's first token stands in the stream
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    files = files.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start"))

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crcs = [
                zlib.crc32(np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes())
                for ids, width in zip(batch["ids"].to_pylist(), batch["token_bytes"].to_pylist())
            ]
            kept = [batch[c] for c in ("doc_id", "part", "start_in_file", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(crcs, pa.int64())], names=["doc_id", "part", "start_in_file", "n_tokens", "ids_crc32"]
            )

    digests = records.mapInArrow(widen, "doc_id bigint, part int, start_in_file bigint, n_tokens bigint, ids_crc32 bigint")
    return digests.join(files, "part").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32"
    )
