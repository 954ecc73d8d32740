"""Compressed token files: a range asymmetric numeral system with shared frequencies.

A folder holds one frequency table and data files.  A data file is a run of
independent blocks; a block holds whole documents, dealt out to interleaved
coder lanes, with checkpoints of the lanes' states and a checksum.  An index
row says where each block lies, so blocks are read in parallel.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.store import NewFile, new_folder, read_range, resolve
from cardlake.llm.tokens import END_ID, encoder
from cardlake.llm.words import text_bytes
from cardlake.session import materialize

WIDE, NARROW = np.dtype("<u4"), np.dtype("<u2")
LANES = 1024
BLOCK_TOKENS = 1 << 19
CHECKPOINT_STEPS = 256
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass
class Frequencies:
    """How often each token id occurs, scaled to a sum of 2 ** bits; ids that occur have 1 at least."""

    scaled: np.ndarray
    bits: int

    @classmethod
    def of(cls, counts: np.ndarray) -> Frequencies:
        present = int((counts > 0).sum())
        bits = max(12, min(22, present.bit_length() + 2))
        share = counts / max(counts.sum(), 1) * ((1 << bits) - present)
        scaled = np.where(counts > 0, 1 + np.floor(share), 0).astype(np.uint64)
        if present:
            scaled[np.argmax(scaled)] += np.uint64((1 << bits) - int(scaled.sum()))
        return cls(scaled, bits)

    def __post_init__(self):
        self.before = np.concatenate([[0], np.cumsum(self.scaled)[:-1]]).astype(np.uint64)
        self.symbols = np.repeat(np.arange(len(self.scaled), dtype=np.uint32), self.scaled.astype(np.int64))

    def to_bytes(self) -> bytes:
        return bytes([self.bits]) + zlib.compress(self.scaled.astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> Frequencies:
        return cls(np.frombuffer(zlib.decompress(data[1:]), "<u4").astype(np.uint64), data[0])


def encode_block(tokens: np.ndarray, table: Frequencies) -> bytes:
    """Token i goes to lane i % LANES.  Lanes are coded backwards, so a reader goes forwards."""
    steps = -(-len(tokens) // LANES)
    states = np.full(LANES, _LOW, np.uint64)
    words, checkpoints, written = [], [], 0
    bits, limit = np.uint64(table.bits), np.uint64(63 - table.bits)
    for step in range(steps - 1, -1, -1):
        ids = tokens[step * LANES: (step + 1) * LANES]
        often, x = table.scaled[ids], states[: len(ids)]
        over = x >= often << limit
        words.append(x[over].astype("<u4"))
        written += len(words[-1])
        x = np.where(over, x >> _WORD, x)
        whole, rest = np.divmod(x, often)
        states[: len(ids)] = (whole << bits) + rest + table.before[ids]
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append((written, states.copy()))
    ahead = np.array([written - w for w, _ in reversed(checkpoints)], "<u4")
    return b"".join([np.array([len(tokens), written], "<u4").tobytes(), ahead.tobytes(),
                     *(s.astype("<u8").tobytes() for _, s in reversed(checkpoints)),
                     *(w.tobytes() for w in reversed(words))])


def decode_block(data: bytes, table: Frequencies, first: int = 0, last: int | None = None) -> np.ndarray:
    """Tokens ``first`` to ``last`` of a block, read from the nearest checkpoint before them."""
    count, written = (int(v) for v in np.frombuffer(data, "<u4", 2))
    last = count if last is None else min(last, count)
    if first >= last:
        return np.zeros(0, np.uint32)
    marks = -(-(-(-count // LANES)) // CHECKPOINT_STEPS)
    mark = first // LANES // CHECKPOINT_STEPS
    at = int(np.frombuffer(data, "<u4", marks, 8)[mark])
    states = np.frombuffer(data, "<u8", LANES, 8 + 4 * marks + 8 * LANES * mark).astype(np.uint64)
    words = np.frombuffer(data, "<u4", written, 8 + 4 * marks + 8 * LANES * marks)
    mask, bits = np.uint64((1 << table.bits) - 1), np.uint64(table.bits)
    begin = mark * CHECKPOINT_STEPS * LANES
    out = np.empty(last - begin, np.uint32)
    for start in range(begin, last, LANES):
        lanes = min(LANES, count - start)
        x = states[:lanes]
        slot = x & mask
        ids = table.symbols[slot]
        x = table.scaled[ids] * (x >> bits) + slot - table.before[ids]
        under = np.flatnonzero(x < _LOW)
        x[under] = x[under] << _WORD | words[at: at + len(under)]
        at += len(under)
        states[:lanes] = x
        out[start - begin: start - begin + lanes] = ids[: last - start]
    return out[first - begin:]


def token_table(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids) with END_ID last; ids are stored as NARROW integers if the vocabulary allows, else as WIDE ones."""

    def run(batches):
        ids_of, end = encoder(tokenizer), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = ids_of.encode(part.column("text").cast(pa.large_binary()).to_pylist())
                ids = [i + end for i in ids]
                if ids_of.size <= 1 << 16:
                    flat = np.frombuffer(b"".join(ids), WIDE).astype(NARROW).tobytes()
                    ends = np.cumsum([len(i) // 2 for i in ids]).tolist()
                    ids = [flat[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())],
                                                 names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def frequencies(tokens: DataFrame, kind: np.dtype = WIDE) -> Frequencies:
    """Counts of all ids of all documents; what reaches the driver has the size of the vocabulary."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                data, _ = text_bytes(batch.column("ids").slice(at, 512))
                found = np.bincount(np.frombuffer(data.tobytes(), kind))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[: len(found)] += found
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], names=["id", "n"])

    rows = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"]] = rows["n"]
    return Frequencies.of(counts)


INDEX = ("part long, file string, block long, offset long, size long, checksum long, tokens long, "
         "doc_ids array<long>, doc_tokens array<long>")


def write(tokens: DataFrame, folder: str, kind: np.dtype = WIDE) -> DataFrame:
    """Write (doc_id, ids), ids stored as ``kind``, in ascending doc_id order below ``folder`` and return the stored index.

    The index has one row per block; ``part`` and ``block`` give the order.  Equal
    doc_ids stay separate documents, ordered by their ids.  An empty table gives
    an empty index.
    """
    table = frequencies(tokens, kind)
    system, path = resolve(f"{folder}/frequencies")
    with system.open_output_stream(path) as out:
        out.write(table.to_bytes())

    def run(batches):
        file, part, number = None, TaskContext.get().partitionId(), 0
        docs: list[int] = []
        held: list[bytes] = []
        size, rows = 0, []

        def flush():
            nonlocal number, size
            data = encode_block(np.frombuffer(b"".join(held), kind), table)
            rows.append({"part": part, "file": file.name, "block": number, "offset": file.write(data), "size": len(data),
                         "checksum": zlib.crc32(data), "tokens": size, "doc_ids": docs.copy(),
                         "doc_tokens": [len(h) // kind.itemsize for h in held]})
            number, size = number + 1, 0
            docs.clear()
            held.clear()

        for batch in batches:
            file = file or NewFile(folder, ".tokens")
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                docs.append(doc)
                held.append(ids)
                size += len(ids) // kind.itemsize
                if size >= BLOCK_TOKENS:
                    flush()
        if held:
            flush()
        if file:
            file.close()
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("part", pa.int64()), ("file", pa.string()), *((n, pa.int64()) for n in ("block", "offset", "size", "checksum", "tokens")),
                ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]))

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    return materialize(ordered.mapInArrow(run, INDEX), "token-index")


def read(spark: SparkSession, index: DataFrame, folder: str) -> DataFrame:
    """Decode every block: (doc_id, start, ids), ``start`` counting the ids of all documents before."""
    system, path = resolve(f"{folder}/frequencies")
    with system.open_input_file(path) as file:
        stored = file.read()
    parts = index.groupBy("part").agg(F.sum("tokens").alias("n"))  # one row per file
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    in_part = F.sum("tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("tokens")
    blocks = (index.withColumn("start", in_part).join(before, "part")
              .withColumn("start", F.col("start") + F.col("part_start"))
              .select("file", "offset", "size", "checksum", "start", "doc_ids", "doc_tokens"))

    def run(batches):
        table = Frequencies.from_bytes(stored)
        for batch in batches:
            for row in batch.to_pylist():
                data = read_range(f"{folder}/{row['file']}", row["offset"], row["size"])
                if zlib.crc32(data) != row["checksum"]:
                    raise ValueError(f"block at {row['offset']} of {row['file']} is damaged")
                raw = decode_block(data, table).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                     pa.array([raw[4 * a: 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    spread = blocks.repartition(spark.sparkContext.defaultParallelism * 2, "file", "offset")
    return spread.mapInArrow(run, "doc_id long, start long, ids binary")


def store_documents(documents: DataFrame, tokenizer: str, folder: str | None = None) -> tuple[DataFrame, str]:
    """Encode documents, write them as token files and return the index and the folder."""
    folder = folder or new_folder(documents.sparkSession, "token-files")
    kind = NARROW if encoder(tokenizer).size <= 1 << 16 else WIDE
    return write(materialize(token_table(documents, tokenizer), "tokens"), folder, kind), folder
