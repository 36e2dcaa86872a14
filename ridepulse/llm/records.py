"""Token ids as length-delimited binary records, with an index for shuffled reads.

A record is the length of its data (8 bytes), the masked CRC-32C of those bytes,
the data and the masked CRC-32C of the data, all little-endian. This is the
framing of TFRecord files, so their readers can open these. The data are the
token ids of one document, unsigned, in 2 bytes each where the vocabulary
allows, else in 4.

The index is a Parquet table with the file and position of each record, so a
reader can take documents in any order. Only files that the index names count:
a task that was lost or run twice may leave another one beside them.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.llm.checksums import crc32c, masked
from ridepulse.llm.tokens import word_tokens

_HEAD, _TAIL = 12, 4
_TEXTS_AT_ONCE = 512


def frame(data: list[bytes]) -> list[bytes]:
    """Each byte string as a record."""
    lengths = [struct.pack("<Q", len(d)) for d in data]
    heads = masked(crc32c(lengths)).astype("<u4").tobytes()
    tails = masked(crc32c(data)).astype("<u4").tobytes()
    return [
        b"".join((n, heads[i : i + 4], d, tails[i : i + 4]))
        for i, n, d in zip(range(0, 4 * len(data), 4), lengths, data)
    ]


def unframe(records: list[bytes]) -> list[bytes]:
    """The data of each record; an error where a length or checksum is wrong."""
    data = [r[_HEAD:-_TAIL] for r in records]
    if frame(data) != records:
        raise ValueError("a record is damaged: its length or checksum doesn't match")
    return data


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and its path there."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_records(docs: DataFrame, tokenizer: str, folder: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2, width: int = 2) -> DataFrame:
    """Write all documents in ascending order of their id; returns the stored index.

    ``folder`` is one that all executors reach. A document's ids are those of its text and
    ``end_id``; a null text is empty. Null ids come first; rows with equal ids are ordered by
    their text. ``width`` is 2 or 4 bytes an id. The index has the id, file, position, length
    in bytes, n_tokens, and start: the number of ids in all records before.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], dtype="<u4")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_of(folder)
        part, tokens = TaskContext.get().partitionId(), word_tokens(tokenizer)
        name, out, position, before = f"part-{part:05d}-{uuid.uuid4().hex}.rec", None, 0, 0
        try:
            for whole in batches:
                for i in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                    batch = whole.slice(i, _TEXTS_AT_ONCE)
                    if out is None:
                        store.create_dir(path, recursive=True)
                        out = store.open_output_stream(f"{path}/{name}")
                    ids = [np.concatenate([x, end]) for x in tokens.encode(batch.column(1))]
                    if width == 2 and max(int(x.max()) for x in ids) > 0xFFFF:
                        raise ValueError("a token id needs more than 2 bytes; write with width=4")
                    records = frame([x.astype(f"<u{width}").tobytes() for x in ids])
                    out.write(b"".join(records))
                    sizes, counts = np.array([len(r) for r in records]), np.array([len(x) for x in ids])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0),
                            pa.array([name] * len(ids)),
                            pa.array(position + np.cumsum(sizes) - sizes),
                            pa.array(sizes),
                            pa.array(counts),
                            pa.array(np.full(len(ids), part, np.int32)),
                            pa.array(before + np.cumsum(counts) - counts),
                        ],
                        names=["doc_id", "file", "position", "length", "n_tokens", "part", "before"],
                    )
                    position, before = position + int(sizes.sum()), before + int(counts.sum())
        finally:
            if out is not None:
                out.close()

    order = [F.col("doc_id"), F.xxhash64("text")]
    dealt = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartitionByRange(*order)
    written = dealt.sortWithinPartitions(*order).mapInArrow(
        write, f"doc_id {kind}, file string, position long, length long, n_tokens long, part int, before long"
    )
    written.write.parquet(f"{folder}/index")
    index = docs.sparkSession.read.schema(written.schema).parquet(f"{folder}/index")
    # One row per file.
    files = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return index.join(F.broadcast(files), "file").select(
        "doc_id", "file", "position", "length", "n_tokens", (F.col("base") + F.col("before")).alias("start")
    )


def read_records(index: DataFrame, folder: str, width: int = 2) -> DataFrame:
    """The rows of ``index``, in any order or selection, with ``ids``: little-endian unsigned 32-bit numbers.

    Lengths and checksums are verified.
    """
    schema = T.StructType([*index.schema, T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_of(folder)
        name, source = None, None
        for whole in batches:
            for i in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch, records = whole.slice(i, _TEXTS_AT_ONCE), []
                for file, position, length in zip(*(batch[c].to_pylist() for c in ("file", "position", "length"))):
                    if file != name:
                        if source is not None:
                            source.close()
                        name, source = file, store.open_input_file(f"{path}/{file}")
                    records.append(source.read_at(length, position))
                ids = [np.frombuffer(d, f"<u{width}").astype("<u4").tobytes() for d in unframe(records)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=schema.names)
        if source is not None:
            source.close()

    return index.mapInArrow(read, schema)
