"""Token ids of a corpus as Arrow files of equal-length sequences.

The corpus is one long run of ids in document order, cut into sequences of one length. A file
holds record batches with two fixed-size-list columns, ``ids`` and ``mask``; sequence ``i`` of
a file is row ``i % BATCH`` of batch ``i // BATCH``, so a trainer maps the file into memory and
takes any sequence without copying or decoding. Only the last sequence of a file is padded;
``mask`` is false there. The folder's ``index`` table tells where each document lies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.encoding import text_encoder
from tidelog.llm.words import slices, text_column

#: Sequences in a record batch.
BATCH = 256


class _SequenceWriter:
    """Appends runs of ids to one file, cutting them into sequences of ``length``."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: pa.DataType):
        self.length, self.id_type = length, id_type
        self.schema = pa.schema({"ids": pa.list_(id_type, length), "mask": pa.list_(pa.bool_(), length)})
        self.file = pa.ipc.new_file(sink, self.schema)
        self.rest = np.empty(0, dtype=id_type.to_pandas_dtype())

    def add(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.rest, ids.astype(self.rest.dtype)])
        size = BATCH * self.length
        full = len(ids) // size * size
        for start in range(0, full, size):
            self._write(ids[start:start + size], size)
        self.rest = ids[full:]

    def close(self) -> None:
        if len(self.rest):
            self._write(self.rest, -(-len(self.rest) // self.length) * self.length)
        self.file.close()

    def _write(self, ids: np.ndarray, size: int) -> None:
        padded = np.concatenate([ids, np.zeros(size - len(ids), dtype=ids.dtype)])
        arrays = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
                  for values in (padded, np.arange(size) < len(ids))]
        self.file.write_batch(pa.RecordBatch.from_arrays(arrays, schema=self.schema))


class TokenFile:
    """Random access to the ids of one file, on local or remote storage."""

    def __init__(self, uri: str):
        files, path = pa.fs.FileSystem.from_uri(uri)
        local = isinstance(files, pa.fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))
        self.size = BATCH * self.file.schema.field("ids").type.list_size
        self.kept: tuple[int, np.ndarray] = (-1, np.empty(0))

    def _batch(self, number: int) -> np.ndarray:
        if self.kept[0] != number:
            self.kept = number, self.file.get_batch(number).column("ids").flatten().to_numpy()
        return self.kept[1]

    def read(self, start: int, count: int) -> Iterator[np.ndarray]:
        """``count`` ids from place ``start``, in runs that share the file's memory."""
        while count > 0:
            batch, at = divmod(start, self.size)
            run = self._batch(batch)[at:at + count]
            yield run
            start, count = start + len(run), count - len(run)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, length: int = 2048) -> DataFrame:
    """Write every document's ids and one ``end_id`` to new files below ``folder``, in ascending
    ``doc_id`` order, and return the index: ``doc_id``, ``file``, ``start`` (place in the file)
    and ``n_tokens``.

    ``folder`` is a URI that all executors can reach and must not hold an index yet. Null and
    empty texts consist of the end id alone. Null ids come first; rows that repeat an id follow
    each other in order of their text. Columns besides ``doc_id`` and ``text`` are not read. A
    task that runs again writes a new file, and the index names only files of finished tasks.
    """
    highest = max(end_id, text_encoder(tokenizer_json).highest_id)
    id_type = pa.uint16() if highest < 1 << 16 else pa.uint32()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = text_encoder(tokenizer_json), TaskContext.get()
        writer, uri, at = None, f"{folder}/tokens-{task.partitionId():08d}-{task.taskAttemptId()}.arrow", 0
        files, path = pa.fs.FileSystem.from_uri(uri)
        for batch in slices(batches):
            if writer is None:
                files.create_dir(path.rpartition("/")[0])
                sink = files.open_output_stream(path)
                writer = _SequenceWriter(sink, length, id_type)
            ids, starts = encode(text_column(batch))
            writer.add(np.insert(ids, starts[1:], end_id))
            starts = starts + np.arange(len(starts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([uri] * len(batch)), pa.array(at + starts[:-1]),
                 pa.array(np.diff(starts))], ["doc_id", "file", "start", "n_tokens"])
            at += int(starts[-1])
        if writer is not None:
            writer.close()
            sink.close()

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    index = rows.mapInArrow(write, f"doc_id {kind}, file string, start long, n_tokens long")
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(index.schema).parquet(f"{folder}/index")


def read_token_checksums(index: DataFrame) -> DataFrame:
    """Read every document's ids back from the files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            checksums = []
            for uri, start, count in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "n_tokens"))):
                if uri != name:
                    name, file = uri, TokenFile(uri)
                checksum = 0
                for run in file.read(start, count):
                    checksum = zlib.crc32(run.astype("<u4"), checksum)
                checksums.append(checksum)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(checksums, pa.int64())],
                                             [*batch.schema.names, "ids_crc32"])

    # One row per file: the window's single task sees file totals, never documents.
    totals = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    bases = totals.select("file", F.coalesce(before, F.lit(0)).alias("base"))
    n_files = max(1, totals.count())
    rows = index.repartitionByRange(n_files, "file", "start").sortWithinPartitions("file", "start")
    checked = rows.mapInArrow(read, rows.schema.simpleString()[7:-1].replace(":", " ") + ", ids_crc32 long")
    return checked.join(bases, "file").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
