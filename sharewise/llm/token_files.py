"""Compressed files of token ids.

Documents are range-partitioned and sorted by id; each task encodes its texts
and writes one file: groups of blocks of ids, each group with the model that its
blocks are coded by (see ``id_coder``) and each block with its sizes and the crc32 of
its ids, then a table of the documents.  Files and the ids in them
follow the order of document ids, and each document ends with ``END``.

A null text is an empty one; documents without an id come first; repeated rows
are documents of their own.  An empty table gives files without documents.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharewise.llm.id_coder import ABREAST, BLOCK, Model, decode_blocks, encode_blocks
from sharewise.llm.shared_files import new_file, open_file
from sharewise.llm.tables import new_folder, read, saved
from sharewise.llm.word_ids import WordIds

MAGIC = b"TOKENS02"
END = 2
GROUP = struct.Struct("<II")  # blocks, bytes of the model
HEAD = struct.Struct("<III")  # ids, coded words, crc32 of the ids as unsigned 32-bit integers
TAIL = struct.Struct("<QI8s")  # where the documents' table begins, its crc32, the magic bytes


class TokenFileWriter:
    """Writes ids in blocks, a group of them at a time, then the documents' table."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.stream, self.waiting, self.documents = stream, np.zeros(0, np.int32), []
        self.size = stream.write(MAGIC)

    def add(self, ids: np.ndarray, doc_ids: pa.Array, lengths: np.ndarray) -> None:
        self.documents.append(pa.RecordBatch.from_arrays([doc_ids, pa.array(lengths, pa.int64())], names=["doc_id", "n_tokens"]))
        self.waiting = np.concatenate([self.waiting, ids])
        group = BLOCK * ABREAST
        while len(self.waiting) >= group:
            self._write(self.waiting[:group])
            self.waiting = self.waiting[group:]

    def _write(self, ids: np.ndarray) -> None:
        blocks = [ids[at : at + BLOCK] for at in range(0, len(ids), BLOCK)]
        if not blocks:
            return
        coded = encode_blocks(blocks)
        model = coded[0][1].packed()
        self.size += self.stream.write(GROUP.pack(len(blocks), len(model)) + model)
        for block, (words, _) in zip(blocks, coded):
            crc = zlib.crc32(block.astype("<u4").tobytes())
            self.size += self.stream.write(HEAD.pack(len(block), len(words), crc) + words.astype("<u2").tobytes())

    def close(self) -> None:
        self._write(self.waiting)
        sink = pa.BufferOutputStream()
        if self.documents:
            with pa.ipc.new_stream(sink, self.documents[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as table:
                for batch in self.documents:
                    table.write_batch(batch)
        table = sink.getvalue().to_pybytes()
        self.stream.write(table + TAIL.pack(self.size, zlib.crc32(table), MAGIC))


def read_token_file(name: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of documents (doc_id, n_tokens) with all their ids in one array."""
    with open_file(name) as stream:
        size = stream.size()
        stream.seek(size - TAIL.size)
        table_at, crc, magic = TAIL.unpack(stream.read(TAIL.size))
        stream.seek(table_at)
        table = stream.read(size - TAIL.size - table_at)
        if magic != MAGIC or zlib.crc32(table) != crc:
            raise ValueError(f"{name} is damaged or no token file")
        if not table:
            return
        stream.seek(len(MAGIC))

        def groups() -> Iterator[np.ndarray]:
            while stream.tell() < table_at:
                coded, sizes, crcs = [], [], []
                number, length = GROUP.unpack(stream.read(GROUP.size))
                model = Model.unpacked(stream.read(length))
                for _ in range(number):
                    ids, words, crc = HEAD.unpack(stream.read(HEAD.size))
                    coded.append((np.frombuffer(stream.read(2 * words), "<u2"), model))
                    sizes.append(ids)
                    crcs.append(crc)
                blocks = [block.astype("<u4") for block in decode_blocks(coded, sizes)]
                if [zlib.crc32(block.tobytes()) for block in blocks] != crcs:
                    raise ValueError(f"{name} has a damaged block")
                yield np.concatenate(blocks)

        feed, waiting = groups(), np.zeros(0, "<u4")
        for batch in pa.ipc.open_stream(table):
            due = int(batch.column(1).to_numpy().sum())
            while len(waiting) < due:
                waiting = np.concatenate([waiting, next(feed)])
            yield batch, waiting[:due]
            waiting = waiting[due:]


@lru_cache(maxsize=1)
def known_words(tokenizer: str) -> WordIds:
    """Ids of words by the tokenizer, remembered from one task of a Python worker to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    return WordIds(lambda words: [x.ids for x in model.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)])


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end: int = END) -> DataFrame:
    """Encode ``documents`` (doc_id, text) with the tokenizer whose JSON is given; the files, in order.

    The tokenizer must treat white space as a boundary that leaves no token.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words(shared.value)
        part = TaskContext.get().partitionId()
        name, count, total = f"{folder}/tokens-{part:06d}.bin", 0, 0
        with new_file(name) as stream:
            writer = TokenFileWriter(stream)
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    some = batch.slice(at, 1000)
                    ids, lengths = known.of_texts([(text.as_py() or "").encode().split() for text in some.column(1)])
                    ids = np.insert(ids, np.cumsum(lengths), end)
                    writer.add(ids, some.column(0), lengths + 1)
                    count, total = count + some.num_rows, total + len(ids)
            writer.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([part]), pa.array([name]), pa.array([count]), pa.array([total])], names=["part", "file", "documents", "ids"]
        )

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(write, "part long, file string, documents long, ids long"), "token-files")


def read_token_files(files: DataFrame, doc_id: str = "long") -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begun = files.withColumn("begin", F.coalesce(F.sum("ids").over(earlier), F.lit(0))).select("file", "begin")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for name, begin in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                for batch, ids in read_token_file(name):
                    lengths = batch.column(1).to_numpy()
                    ends = np.cumsum(lengths)
                    data = memoryview(ids.tobytes())
                    crcs = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), pa.array(begin + ends - lengths), batch.column(1), pa.array(crcs, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )
                    begin += len(ids)

    number = max(1, files.count())
    return begun.repartition(number).mapInArrow(unpack, f"doc_id {doc_id}, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents of a data folder as token files below the checkpoint folder, and read them back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    files = write_token_files(documents, new_folder(spark, "tokens"), tokenizer)
    return read_token_files(files, documents.schema["doc_id"].dataType.simpleString())
