"""Token files: the ids of whole documents, range-coded, in the order of their keys.

A file is a row of segments.  A segment holds some whole documents: a zlib-packed
JSON index (their ids and token counts), then their tokens as one group of
``range_coder``, which has a checksum and needs no other group.  A listing names
each segment's file, place and the tokens before it, so any of them can be read by
itself.
"""

from __future__ import annotations

import json
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.bpe import read_vocabulary, unit_encoder
from orderlake.llm.frames import reading_tasks
from orderlake.llm.range_coder import decode_group, encode_group

SIZE = struct.Struct("<I")
#: Ids after which a segment ends; a longer document gets a segment of its own length.
SEGMENT_IDS = 2_000_000
#: Texts encoded at a time.
TEXTS = 500
LISTING = "part int, path string, at long, size long, ids_before long, n_ids long"


def segment_bytes(keys: list[str | None], counts: list[int], ids: np.ndarray) -> bytes:
    index = zlib.compress(json.dumps([keys, counts]).encode())
    return SIZE.pack(len(index)) + index + encode_group(ids)


def read_segment(data: bytes) -> tuple[list[str | None], list[int], np.ndarray]:
    """Keys, token counts and all ids of a segment; raises ValueError if it is damaged."""
    end = SIZE.size + SIZE.unpack_from(data)[0]
    keys, counts = json.loads(zlib.decompress(data[SIZE.size : end]))
    return keys, counts, decode_group(data[end:])


def write_token_files(docs: DataFrame, folder: str, vocab_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, with ``end_id`` after it, into files in ``folder``; returns their listing.

    Documents are in ascending order of ``key``, null first; equal keys are in the
    order of their texts' hashes.  Null and empty texts hold the end id alone.  The
    listing names only what successful tasks wrote.  An empty table gives an
    empty listing.
    """
    vocab = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocab_path))
    end = SIZE.pack(end_id)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        name = f"tokens-{uuid.uuid4().hex}.bin"
        encoder, part = unit_encoder(vocab.value), TaskContext.get().partitionId()
        out, rows, at, before = None, [], 0, 0
        keys: list[str | None] = []
        parts: list[bytes] = []
        held = 0

        def flush() -> None:
            nonlocal out, at, before, held
            if out is None:
                out = files.open_output_stream(posixpath.join(root, name), compression=None)
            data = segment_bytes(keys, [len(p) // 4 for p in parts], np.frombuffer(b"".join(parts), "<u4"))
            out.write(data)
            rows.append((part, posixpath.join(folder, name), at, len(data), before, held))
            at, before, held = at + len(data), before + held, 0
            keys.clear()
            parts.clear()

        for batch in batches:
            for i in range(0, len(batch), TEXTS):
                few = batch.iloc[i : i + TEXTS]
                for k, ids in zip(few["key"], encoder.encode(few["text"])):
                    keys.append(k)
                    parts.append(ids + end)
                    held += len(parts[-1]) // 4
                    if held >= SEGMENT_IDS:
                        flush()
        if keys:
            flush()
        if out is not None:
            out.close()
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in LISTING.split(", ")])

    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    name = f"`{key}`"
    rows = docs.select(F.col(name).alias("order"), F.col(f"`{text}`").alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("order", "tie").sortWithinPartitions("order", "tie")
    listing = posixpath.join(folder, "listing")
    ordered.select(F.col("order").cast("string").alias("key"), "text").mapInPandas(write, LISTING).write.parquet(listing)
    return docs.sparkSession.read.parquet(listing)


def read_token_files(listing: DataFrame) -> DataFrame:
    """Documents of the listed files: key, start (ids of all documents before it), n_tokens, ids_crc32 and ids."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, at, size, before in zip(batch["path"], batch["at"], batch["size"], batch["before"]):
                files, inner = fs.FileSystem.from_uri(path)
                with files.open_input_file(inner) as file:
                    keys, counts, ids = read_segment(file.read_at(size, at))
                ends = np.cumsum(counts)
                each = [ids[e - n : e].tobytes() for e, n in zip(ends, counts)]
                yield pd.DataFrame({
                    "key": pd.Series(keys, dtype=object), "start": before + ends - counts, "n_tokens": counts,
                    "ids_crc32": [zlib.crc32(i) for i in each], "ids": each})

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = listing.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    segments = listing.join(offsets, "part").select("path", "at", "size", (F.col("ids_before") + F.col("offset")).alias("before"))
    return segments.repartition(reading_tasks(listing, task_bytes=8 << 20), "path", "at").mapInPandas(read, "key string, start long, n_tokens long, ids_crc32 long, ids binary")
