"""Token ids as Arrow files of equal-length sequences.

Documents are encoded in order, by default of their ids, and laid end to end. Each file covers a range of them
and holds record batches with a fixed-size list of token ids and one of mask bits per sequence, so any
sequence of a memory-mapped file can be read without copying. The mask is false in the padding at a
file's end. Each sequence also names the documents that start in it, with their lengths.
"""

from __future__ import annotations

import functools
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm.staging import saved
from ledgerlake.session import new_run_dir

SEQUENCE_LENGTH = 2048
END_ID = 1
SEQUENCES_PER_BATCH = 64
#: Pieces whose ids a worker remembers before it starts anew.
REMEMBERED_PIECES = 300_000


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` model, remembering the ids of each piece it has met.

    The tokenizer splits a text into words, digits and runs of signs before it merges characters, so
    equal pieces always have equal ids. Texts of ASCII and accented Latin letters are split here by
    the same rule; any other text goes through the tokenizer's own normaliser and splitter.
    """

    _SPLITTER = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    _PLAIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
    _PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known = {}
        self.splits_words = self._splits_words(json.loads(definition))

    @classmethod
    def _splits_words(cls, settings: dict) -> bool:
        """Whether the tokenizer lower-cases texts and splits them by ``_SPLITTER``."""
        steps = (settings.get("pre_tokenizer") or {}).get("pretokenizers", [])
        lowered = any(n["type"] == "Lowercase" for n in (settings.get("normalizer") or {}).get("normalizers", []))
        return lowered and any((step.get("pattern") or {}).get("Regex") == cls._SPLITTER for step in steps)

    def _piece(self, piece: str) -> bytes:
        # Bytes are written as printable characters, which ASCII pieces are already.
        mapped = piece if piece.isascii() else self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)[0][0]
        ids = np.array([token.id for token in self.tokenizer.model.tokenize(mapped)], dtype=self.dtype).tobytes()
        if len(self.known) >= REMEMBERED_PIECES:
            self.known.clear()
        self.known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of one text as little-endian integers, without special tokens added."""
        if not self.splits_words or "<|" in text or not self._PLAIN.fullmatch(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()
        known = self.known.get
        return b"".join([known(piece) or self._piece(piece) for piece in self._PIECES.findall(text.lower())])


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def _sequences(ids: np.ndarray, used: int, length: int, starting: list[list], id_type: pa.DataType) -> pa.RecordBatch:
    """A batch of sequences; ``starting`` has the (doc_id, length) pairs of each."""
    mask = np.arange(len(ids)) < used
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in starting]))).astype(np.int32)
    flat = [document for s in starting for document in s]
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
         pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
         pa.ListArray.from_arrays(pa.array(bounds), pa.array([d for d, _ in flat], id_type)),
         pa.ListArray.from_arrays(pa.array(bounds), pa.array([n for _, n in flat], pa.int64()))],
        names=["input_ids", "mask", "doc_ids", "doc_lengths"])


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      length: int = SEQUENCE_LENGTH, order: Column | None = None) -> DataFrame:
    """Write the encoded texts of documents (doc_id, text) and return one row per file.

    ``folder`` is a path or URI that all executors reach; ``tokenizer`` is a tokenizer's JSON
    definition. Null texts count as empty; each document ends with ``end_id``. Files have new names,
    and only those listed in the result count: an attempt that failed may leave others behind.
    The rows have path, part (which ascends with the order of the documents), first_doc_id, n_documents and
    n_tokens. ``order`` is an expression over the documents that replaces the ascending doc_id.
    """
    uri = folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"
    id_type = documents.schema["doc_id"].dataType.simpleString()
    span = length * SEQUENCES_PER_BATCH

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        store, root = fs.FileSystem.from_uri(uri)
        path = f"{root}/{uuid.uuid4().hex}.arrow"
        end, width = np.array([end_id], dtype=encoder.dtype).tobytes(), encoder.dtype.itemsize
        pending, starting, total, n_documents, first, writer = bytearray(), [[]], 0, 0, None, None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            if writer is None and len(batch):
                store.create_dir(root, recursive=True)
                sink = store.open_output_stream(path)
                writer = pa.ipc.new_file(sink, _sequences(np.zeros(0, encoder.dtype), 0, length, [], kind).schema)
                first = batch.column("doc_id")[:1]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                sequence = len(pending) // width // length
                starting += [[] for _ in range(sequence + 1 - len(starting))]
                starting[sequence].append((doc_id, len(ids) // width))
                pending += ids
                total, n_documents = total + len(ids) // width, n_documents + 1
                while len(pending) >= span * width:
                    starting += [[] for _ in range(SEQUENCES_PER_BATCH - len(starting))]
                    writer.write_batch(_sequences(np.frombuffer(bytes(pending[:span * width]), encoder.dtype), span,
                                                  length, starting[:SEQUENCES_PER_BATCH], kind))
                    del pending[:span * width], starting[:SEQUENCES_PER_BATCH]
        if writer is None:
            return
        used = len(pending) // width
        ids = np.zeros(-(-used // length) * length, encoder.dtype)
        ids[:used] = np.frombuffer(bytes(pending), encoder.dtype)
        starting += [[] for _ in range(len(ids) // length - len(starting))]
        writer.write_batch(_sequences(ids, used, length, starting[:len(ids) // length], kind))
        writer.close()
        sink.close()
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([part]), first, pa.array([n_documents]), pa.array([total])],
                                         names=["path", "part", "first_doc_id", "n_documents", "n_tokens"])

    placed = documents.select("doc_id", "text", (F.col("doc_id") if order is None else order).alias("place"))
    ordered = placed.repartitionByRange("place").sortWithinPartitions("place").drop("place")
    return saved(ordered.mapInArrow(
        write, f"path string, part bigint, first_doc_id {id_type}, n_documents bigint, n_tokens bigint"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read written files back: one row per document with doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it, over all files; the checksum is that of the
    document's ids as little-endian 32-bit integers.
    """
    uri = folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"
    id_type = files.schema["first_doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(uri)
        for file in (row for batch in batches for row in batch.to_pylist()):
            start = file["start"]
            with store.open_input_file(file["path"]) as source:
                reader = pa.ipc.open_file(source)
                left, at, waiting = np.zeros(0, np.uint32), 0, []
                for k in range(reader.num_record_batches):
                    batch = reader.get_batch(k)
                    ids = batch.column("input_ids").flatten().to_numpy()
                    used = batch.column("mask").flatten().to_numpy(zero_copy_only=False)
                    left = np.concatenate((left[at:], ids[used].astype("<u4")))
                    waiting += zip(batch.column("doc_ids").flatten().to_pylist(),
                                   batch.column("doc_lengths").flatten().to_pylist())
                    at, rows = 0, []
                    while len(rows) < len(waiting) and at + waiting[len(rows)][1] <= len(left):
                        doc_id, n = waiting[len(rows)]
                        rows.append((doc_id, start, n, zlib.crc32(left[at:at + n].tobytes())))
                        at, start = at + n, start + n
                    del waiting[:len(rows)]
                    if rows:
                        columns = [pa.array(c) for c in zip(*rows)]
                        columns[0] = columns[0].cast(batch.schema.field("doc_ids").type.value_type)
                        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file, so the running total over all of them is small.
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count()), "path").mapInArrow(
        read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenizer_definition() -> str:
    """The 49,000-entry word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, documents: DataFrame, order: Column | None = None) -> DataFrame:
    """Write documents as token files in the shared folder, and index them from what was written."""
    folder = new_run_dir(spark, "token_files")
    return read_token_files(write_token_files(documents, folder, tokenizer_definition(), order=order), folder)


def token_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Place, length and checksum of every document in the token files written from all documents."""
    return encode_documents(spark, spark.read.parquet(os.path.join(data_root, "documents.parquet")))
