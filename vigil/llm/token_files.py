"""Token ids as Arrow files of equal-length sequences, for training jobs that map them into memory.

Each file is an Arrow stream in the random-access file format. Its batches hold ``ids`` and
``mask`` as fixed-size lists, so sequence ``k`` of a mapped file is a slice without a copy, and
``documents``: the documents that end in a sequence, with the place after their last token. Only
a file's last sequence has padding, where the mask is false.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tokens import encoder

#: Sequences in a batch.
BATCH = 256
ENDS = pa.list_(pa.struct([("doc_id", pa.int64()), ("stop", pa.int32())]))


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path in it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, size: int = 1024, end: int = 0) -> DataFrame:
    """Write the ids of all documents in ascending ``doc_id`` order, each followed by ``end``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty.
    Rows with the same ``doc_id`` follow each other in the order of their texts; a null id comes
    first. ``folder`` is a path or URI that all executors share and that Arrow can open. Returns
    one row for each file: ``path``, ``n_tokens`` and ``first``, the tokens in all files before it.
    An empty table gives no file. A task that is run again writes another file; only the files
    returned here count.
    """
    spark, unsigned = docs.sparkSession, lambda of: np.uint16 if of.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = encoder(tokenizer)
        kind = unsigned(of)
        schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), size)), ("mask", pa.list_(pa.bool_(), size)), ("documents", ENDS)])
        path, writer, total = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.arrow", None, 0
        ids, ends, held = [], [], 0  # not yet written; ends count from the first held token

        def put(rows: int) -> None:
            nonlocal ids, ends, held
            flat = np.concatenate(ids) if ids else np.zeros(0, kind)
            whole, n = flat[: rows * size], min(held, rows * size)
            stops = np.array([stop for _, stop in ends], np.int64)
            out = int(np.searchsorted(stops, n, "right"))
            row = (stops[:out] - 1) // size
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array([d for d, _ in ends[:out]], pa.int64()), pa.array(stops[:out] - row * size, pa.int32())], ["doc_id", "stop"]),
            )
            padded = np.concatenate([whole, np.zeros(rows * size - len(whole), kind)])
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), size) for x in (padded, np.arange(rows * size) < n)]
            writer.write_batch(pa.RecordBatch.from_arrays([*columns, lists], schema=schema))
            ids, ends, held = [flat[n:]], [(d, stop - n) for d, stop in ends[out:]], held - n

        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                for doc_id, found in zip(part.column(0).to_pylist(), of.encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                    ids.append(np.append(np.frombuffer(found, "<u4"), end).astype(kind))
                    held += len(ids[-1])
                    total += len(ids[-1])
                    ends.append((doc_id, held))
                if writer is None and held:
                    system, inside = located(path)
                    system.create_dir(inside.rpartition("/")[0], recursive=True)
                    sink = system.open_output_stream(inside)
                    writer = pa.ipc.new_file(sink, schema)
                while held >= BATCH * size:
                    put(BATCH)
        if writer is not None:
            if held:
                put(-(-held // size))
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_tokens": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    found = ordered.mapInArrow(written, "path string, n_tokens long").withColumn("part", F.spark_partition_id()).collect()
    files, first = [], 0
    for file in sorted(found, key=lambda f: f.part):
        files.append((file.path, file.n_tokens, first))
        first += file.n_tokens
    return spark.createDataFrame(files, "path string, n_tokens long, first long")


def read_documents(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every document in token files: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids``.

    ``files`` is what :func:`write_token_files` returned. Each file is read by one task, a batch
    at a time. The ids are little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                system, inside = located(path)
                with system.open_input_file(inside) as source:
                    reader, begun = pa.ipc.open_file(source), b""
                    for k in range(reader.num_record_batches):
                        got = reader.get_batch(k)
                        size = got.column(0).type.list_size
                        flat = got.column(0).flatten().to_numpy()[got.column(1).flatten().to_numpy(zero_copy_only=False)].astype("<u4").tobytes()
                        ends = got.column(2)
                        rows = np.repeat(np.arange(got.num_rows), ends.value_lengths().to_numpy())
                        stops = (rows * size + ends.flatten().field("stop").to_numpy()).tolist()
                        pieces = [flat[4 * a : 4 * b] for a, b in zip([0, *stops], stops, strict=False)]
                        if pieces:
                            pieces[0], begun = begun + pieces[0], b""
                            counts = np.array([len(p) // 4 for p in pieces], np.int64)
                            starts = first + np.cumsum(counts) - counts
                            first += int(counts.sum())
                            yield pa.RecordBatch.from_arrays([ends.flatten().field("doc_id"), pa.array(starts), pa.array(counts), pa.array(pieces, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                        begun += flat[4 * (stops[-1] if stops else 0) :]

    n = max(1, files.count())
    return files.select("path", "first").repartition(n).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
