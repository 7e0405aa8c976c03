"""Write token ids as seekable zstandard files and read single documents back.

A file holds one independent zstandard frame per document, then a skippable frame with
the documents' ids, then a skippable frame with the seek table of the public zstandard
seekable format: compressed size, plain size and checksum of every frame.  A reader
fetches the tables from the end of the file and decompresses only what it is asked for.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agripanel.llm.common import read_table, store, text_slices
from agripanel.llm.encoding import TextEncoder, with_end
from agripanel.session import fresh_path

SKIPPABLE, SEEK_SKIPPABLE, SEEK_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
MANIFEST = "file string, first_id long, n_documents long, n_tokens long"
READ = "doc_id long, start long, n_tokens long, ids_crc32 long, file string, place long"


def open_filesystem(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a local path or a URL, and the path within it."""
    return pa.fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pa.fs.LocalFileSystem(), path)


class TokenFileWriter:
    """Append documents' ids, frame by frame; the tables follow on closing."""

    def __init__(self, stream, id_bytes: int):
        self.stream, self.kind = stream, f"<u{id_bytes}"
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=False)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        raw = ids.astype(self.kind).tobytes()
        frame = self.compressor.compress(raw)
        self.stream.write(frame)
        self.entries.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.doc_ids.append(doc_id)

    def close(self) -> None:
        keys = np.array([int(self.kind[2:]), *self.doc_ids], "<i8").tobytes()
        self.stream.write(struct.pack("<II", SKIPPABLE, len(keys)) + keys)
        # The seek table lists every frame before it, the one with the document ids too.
        table = np.array([*self.entries, (len(keys) + 8, 0, 0)], ENTRY).tobytes()
        self.stream.write(struct.pack("<II", SEEK_SKIPPABLE, len(table) + 9) + table)
        self.stream.write(struct.pack("<IBI", len(self.entries) + 1, 0x80, SEEK_MAGIC))
        self.stream.close()


class TokenFileReader:
    """Read documents by their place in the file; each frame is checked against its checksum."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        frames, flags, magic = struct.unpack("<IBI", stream.read_at(9, size - 9))
        if magic != SEEK_MAGIC or flags != 0x80:
            raise ValueError("not a seekable token file")
        table = np.frombuffer(stream.read_at(frames * ENTRY.itemsize, size - 9 - frames * ENTRY.itemsize), ENTRY)
        self.starts = np.cumsum(table["packed"], dtype=np.int64) - table["packed"]
        keys = np.frombuffer(stream.read_at(int(table["packed"][-1]) - 8, int(self.starts[-1]) + 8), "<i8")
        self.kind, self.doc_ids, self.entries = f"<u{keys[0]}", keys[1:], table[:-1]
        self.decompressor = zstandard.ZstdDecompressor()

    def ids(self, place: int) -> np.ndarray:
        packed, plain, checksum = self.entries[place].tolist()
        raw = self.decompressor.decompress(self.stream.read_at(packed, int(self.starts[place])), max_output_size=plain)
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {place} is damaged")
        return np.frombuffer(raw, self.kind).astype("<u4")


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Write one file per task in ascending id order and return the stored list of files.

    A null text is empty and a null id is written as -1; every document ends with ``end_id``.  Repeated ids keep all their
    rows.  A task that is run again writes files of new names, and the list names those
    of the attempt that counted.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_path)
        id_bytes = 2 if len(encoder.n_bytes) <= 1 << 16 and end_id < 1 << 16 else 4
        writer, tokens, name = None, 0, f"{path}/{uuid.uuid4().hex}.tokens.zst"
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                doc_ids = batch.column(0).slice(at, len(texts)).to_pylist()
                at += len(texts)
                ids, lengths = with_end(*encoder.encode(texts), end_id)
                if writer is None:
                    files, inner = open_filesystem(name)
                    files.create_dir(inner.rpartition("/")[0])
                    writer = TokenFileWriter(files.open_output_stream(inner, compression=None), id_bytes)
                for doc_id, end, n in zip(doc_ids, np.cumsum(lengths).tolist(), lengths.tolist(), strict=True):
                    writer.add(doc_id, ids[end - n : end])
                tokens += len(ids)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first_id": [writer.doc_ids[0]], "n_documents": [len(writer.doc_ids)], "n_tokens": [tokens]})

    columns = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-1)).alias("id"), F.col(text_column).alias("text"))
    ordered = columns.repartitionByRange("id").sortWithinPartitions("id")
    files = store(ordered.mapInArrow(write, MANIFEST), "token_files")
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("ids_before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files.

    ``start`` counts the ids of all documents before it, ``place`` the documents before it in
    its file; ``n_tokens`` and ``ids_crc32`` come from its decompressed ids.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                source, inner = open_filesystem(name)
                with source.open_input_file(inner) as stream:
                    reader = TokenFileReader(stream)
                    found = [(len(ids := reader.ids(i)), zlib.crc32(ids)) for i in range(len(reader.doc_ids))]
                lengths = np.array([n for n, _ in found], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(reader.doc_ids), pa.array(before + np.cumsum(lengths) - lengths), pa.array(lengths),
                     pa.array([crc for _, crc in found], pa.int64()), pa.array([name] * len(found)), pa.array(np.arange(len(found)))],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "file", "place"],
                )

    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return files.select("file", "ids_before").repartition(tasks).mapInArrow(read, READ)


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read every frame back and locate each document in the stream of ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(read_table(spark, data_dir, "documents"), fresh_path(spark, "corpus", "tokens"), tokenizer)
    return read_token_files(files).select("doc_id", "start", "n_tokens", "ids_crc32")
