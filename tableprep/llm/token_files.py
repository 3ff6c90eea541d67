"""Write documents as token ids in compressed files, and read single documents or all of them back.

Each file holds documents in ascending id order. Every document is a
zstandard frame of its own over its id array, compressed with one dictionary
that all files share, so a short document compresses well and can be read
without its neighbours.

File layout, all numbers little-endian:
    8 bytes   b"TOKIDS01"
    32 bytes  SHA-256 of the dictionary
    1 byte    width of an id: 2 or 4 bytes
    ...       frames
    24 bytes per document: doc_id, offset of its frame, number of ids
    16 bytes  offset of that index, number of documents

Beside the files lie `dictionary/` and `files/`, two small Parquet tables: the
dictionary, and per file its path, first id, documents and tokens. A file that
a lost or repeated task left behind is in no row of `files` and is never read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.llm.tokenize import encoded_texts, ids, read_tokenizer, tokenizer_path
from tableprep.sources.tables import read_table
from tableprep.workspace import new_run_dir

MAGIC = b"TOKIDS01"
HEAD = len(MAGIC) + 33
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("n", "<i8")])


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A zstandard dictionary; with too few samples to train on, their own bytes."""
    import zstandard

    samples = [s for s in samples if len(s) >= 8]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size]


def _coder(kind: str, dictionary: bytes):
    import zstandard

    return getattr(zstandard, kind)(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text", samples: int = 1000
) -> None:
    """Encode all texts (null: empty), append end_id to each, and write them in ascending order of id.

    The dictionary learns from the first 8,000 characters of `samples`
    documents, chosen by a hash of their id. Rows with equal ids are all kept.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    chosen = rows.select("doc_id", F.left("text", F.lit(8000)).alias("text")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(samples).toArrow()
    wide = max(_largest_id(tokenizer), end_id) >= 1 << 16
    kind = "<u4" if wide else "<u2"
    dictionary = train_dictionary([ids(e).astype(kind).tobytes() for e in encoded_texts(chosen.column("text"), tokenizer)])
    spark.createDataFrame([(dictionary,)], "dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    shared = spark.sparkContext.broadcast((tokenizer, dictionary))

    def run(batches):
        tokenizer, dictionary = shared.value
        path, out, index, at = f"{folder}/{uuid.uuid4().hex}.tokens", None, [], HEAD
        compress = _coder("ZstdCompressor", dictionary).compress
        for batch in batches:
            if out is None and len(batch):
                system, place = pafs.FileSystem.from_uri(path)
                out = system.open_output_stream(place)
                out.write(MAGIC + hashlib.sha256(dictionary).digest() + bytes([4 if wide else 2]))
            for doc_id, encoded in zip(batch.column(0).to_pylist(), encoded_texts(batch.column(1), tokenizer), strict=True):
                tokens = np.append(ids(encoded), end_id).astype(kind)
                frame = compress(tokens.tobytes())
                out.write(frame)
                index.append((doc_id, at, len(tokens)))
                at += len(frame)
        if out is not None:
            table = np.array(index, INDEX)
            out.write(table.tobytes() + np.array([at, len(table)], "<i8").tobytes())
            out.close()
            row = [[path], [index[0][0]], [len(index)], [int(table["n"].sum())]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], names=["path", "first_id", "documents", "tokens"])

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "path string, first_id long, documents long, tokens long").write.parquet(f"{folder}/files")


def _largest_id(tokenizer: str) -> int:
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(tokenizer).get_vocab().values(), default=0)


def read_index(file) -> np.ndarray:
    """The documents of an open token file: doc_id, offset and number of ids."""
    size = file.size()
    at, n = np.frombuffer(file.read_at(16, size - 16), "<i8")
    return np.frombuffer(file.read_at(int(n) * INDEX.itemsize, int(at)), INDEX)


def read_document(path: str, doc_id: int, dictionary: bytes) -> np.ndarray | None:
    """One document's ids, from its frame alone; None if the file has no such document."""
    system, place = pafs.FileSystem.from_uri(path)
    with system.open_input_file(place) as file:
        head, index = file.read_at(HEAD, 0), read_index(file)
        found = np.flatnonzero(index["doc_id"] == doc_id)
        if not len(found):
            return None
        if head[8:40] != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} was written with another dictionary")
        begin = index["offset"][found[0]]
        ends = [*index["offset"][1:], np.frombuffer(file.read_at(16, file.size() - 16), "<i8")[0]]
        frame = file.read_at(int(ends[found[0]] - begin), int(begin))
        return np.frombuffer(_coder("ZstdDecompressor", dictionary).decompress(frame), f"<u{head[40]}")


def read_tokens(spark: SparkSession, folder: str, measure: Callable[[np.ndarray], object], field: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and measure(ids) of every document."""
    dictionary = spark.read.parquet(f"{folder}/dictionary").first()[0]
    shared = spark.sparkContext.broadcast(dictionary)

    def run(batches):
        decompress = _coder("ZstdDecompressor", shared.value).decompress
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, place = pafs.FileSystem.from_uri(path)
                with system.open_input_file(place) as file:
                    head, index = file.read_at(HEAD, 0), read_index(file)
                    if head[:8] != MAGIC or head[8:40] != hashlib.sha256(shared.value).digest():
                        raise ValueError(f"{path} is no token file of this dictionary")
                    ends = np.append(index["offset"][1:], np.frombuffer(file.read_at(16, file.size() - 16), "<i8")[0])
                    found = []
                    for begin, end in zip(index["offset"].tolist(), ends.tolist(), strict=True):
                        frame = file.read_at(end - begin, begin)
                        found.append(measure(np.frombuffer(decompress(frame), f"<u{head[40]}")))
                starts = start + np.cumsum(index["n"]) - index["n"]
                columns = [pa.array(index["doc_id"]), pa.array(starts), pa.array(index["n"]), pa.array(found)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "measured"])

    # One row per file: small enough to be put in order in one task.
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files").select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    spread = files.repartition(spark.sparkContext.defaultParallelism * 4, "path")
    kind = field.split()[1]
    return spread.mapInArrow(run, f"doc_id long, start long, n_tokens long, measured {kind}").withColumnRenamed("measured", field.split()[0])


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files and return what they hold, with a checksum of each document's ids."""
    path = new_run_dir(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, read_tokenizer(tokenizer_path("word_bpe_49k.json", tokenizers)), end_id)
    return read_tokens(spark, path, lambda found: zlib.crc32(found.astype("<u4").tobytes()), "ids_crc32 long")
