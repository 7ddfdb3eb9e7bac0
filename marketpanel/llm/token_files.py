"""Token ids in Arrow files of equal-length sequences, for training loaders that read at random.

Documents are put in order of their id over range partitions, and each partition writes one pair of
Arrow IPC files. The sequence file holds fixed-size lists of ids, and masks that are false on the
filling at the end of the last sequence. All its batches but the last have the same number of
sequences, so sequence ``i`` is found by division and read as a view of the mapped file. The document
file says where each document starts among the ids. Every text ends with ``end_id``; documents run on
across sequences, but not across files.

Null texts are empty and hold the end id alone. Rows with a null id come first, rows of equal id are
ordered by text, and each row is a document of its own. An empty table gives no files. Columns other
than id and text are not read. A task that is run again writes files of a new name, and only files of
finished tasks are listed, so lost executors leave nothing half-written in the list.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketpanel.session import keep_table, scratch_folder

END_ID = 2
LENGTH = 2048
BATCH = 512
FILES = "shard long, path string, documents long, n_tokens long"

# A byte-level splitter always cuts before blanks that follow other text, and between a letter and one of
# these marks. So the pieces between such cuts give the same ids alone as within their text.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PIECE = re.compile(
    rf"[ \t\n\r]*[{LETTERS}]+(?=[ \t\n\r!,.;:?])|[!,.;:?]+(?=[ \t\n\r])|[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+"
)
# Other blanks of Unicode or of this language; texts that hold one are encoded whole.
OTHER_BLANKS = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \t\n\r"] + ["\u180e"]
KEPT_PIECES, LONGEST = 1_000_000, 64
TEXT_AT_ONCE = 4 << 20


class TokenEncoder:
    """Ids of whole texts as the tokenizer gives them; ids of pieces that come again are kept."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        self.by_piece = (
            splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space") and splitter.get("use_regex", True)
            and not parts.get("normalizer") and not parts.get("truncation") and not parts.get("padding")
            and all(re.fullmatch(r"[<|>a-z_]+", t["content"]) and not t["lstrip"] and not t["rstrip"] for t in parts.get("added_tokens", []))
        )
        vocabulary = self.tokenizer.get_vocab()
        self.kind = np.dtype("<u2" if max(vocabulary.values(), default=0) < 1 << 16 else "<u4")
        # a character of a byte-level token stands for one byte
        self.sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, number in vocabulary.items():
            self.sizes[number] = len(token)
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in found]

    def _learn(self, pieces: set[str]) -> None:
        """Keep the ids of new pieces. Those that start with a blank are encoded as one text, then cut by bytes."""
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        joined = [p for p in new if p[0] in " \t\n\r" and p[-1] not in " \t\n\r"]
        alone = list(set(new) - set(joined))
        self.known.update(zip(alone, self._ids(alone)))
        if not joined:
            return
        ids = np.frombuffer(self._ids(["".join(joined)])[0], self.kind)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(p.encode()) for p in joined])) + 1
        data, cuts = ids.tobytes(), [0, *(ends * self.kind.itemsize).tolist()]
        self.known.update((piece, data[start:stop]) for piece, start, stop in zip(joined, cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian numbers of type ``kind``."""
        part, size = [], 0
        for number, text in enumerate(texts, 1):
            part.append(text)
            size += len(text)
            if size > TEXT_AT_ONCE or number == len(texts):
                yield from self._encode(part)
                part, size = [], 0

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        whole = [not self.by_piece or any(blank in text for blank in OTHER_BLANKS) for text in texts]
        cut = [None if alone else PIECE.findall(text) for text, alone in zip(texts, whole)]
        pieces = set().union(*filter(None, cut))
        self._learn(pieces)
        for text, parts in zip(texts, cut):
            yield self._ids([text])[0] if parts is None else b"".join(map(self.known.__getitem__, parts))
        for piece in pieces:
            if len(piece) > LONGEST:
                del self.known[piece]


@cache
def _encoder(definition: str) -> TokenEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks use all cores already
    return TokenEncoder(definition)


def _open(uri: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(uri)
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


class SequenceWriter:
    """Writes a stream of ids as batches of equal-length sequences."""

    def __init__(self, uri: str, kind: np.dtype, length: int):
        store, path = fs.FileSystem.from_uri(uri)
        store.create_dir(os.path.dirname(path), recursive=True)
        self.kind, self.length, self.waiting = kind, length, bytearray()
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = store.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def _write(self, size: int) -> None:
        ids = np.frombuffer(bytes(self.waiting[:size]), self.kind)
        del self.waiting[:size]
        filling = -len(ids) % self.length
        mask = np.arange(len(ids) + filling) < len(ids)
        lists = [np.pad(ids, (0, filling)), mask]
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in lists]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def add(self, ids: bytes) -> None:
        self.waiting += ids
        full = BATCH * self.length * self.kind.itemsize
        while len(self.waiting) >= full:
            self._write(full)

    def close(self) -> None:
        if self.waiting:
            self._write(len(self.waiting))
        self.file.close()
        self.sink.close()


class SequenceFile:
    """Random access to a sequence file; ids and masks are views of the mapped file."""

    def __init__(self, uri: str):
        self.file = pa.ipc.open_file(_open(uri))
        self.batches = self.file.num_record_batches
        self.length = self.file.schema.field("ids").type.list_size

    def __len__(self) -> int:
        return (self.batches - 1) * BATCH + self.file.get_batch(self.batches - 1).num_rows if self.batches else 0

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch, row = self.file.get_batch(number // BATCH), number % BATCH
        ids, mask = (batch.column(c).values.slice(row * self.length, self.length) for c in ("ids", "mask"))
        return ids.to_numpy(), mask

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``, counted over all sequences."""
        size = BATCH * self.length
        parts = [
            self.file.get_batch(b).column("ids").values.to_numpy()[max(0, start - b * size) : stop - b * size]
            for b in range(start // size, -(-stop // size))
        ]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, length: int = LENGTH
) -> DataFrame:
    """Write ``docs(doc_id, text)`` under ``folder``, which all executors must see; returns the list of files.

    ``start`` is the number of ids in the files before. The list is stored in ``folder`` too.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = np.array([end_id], encoder.kind).tobytes()
        shard = TaskContext.get().partitionId()
        path = f"{folder}/files/{shard:06}-{uuid.uuid4().hex}"
        sequences = None
        rows = total = 0
        for batch in batches:
            if sequences is None:
                sequences = SequenceWriter(f"{path}.sequences.arrow", encoder.kind, length)
                store, name = fs.FileSystem.from_uri(f"{path}.documents.arrow")
                sink = store.open_output_stream(name)
                listed = pa.ipc.new_file(sink, DOCUMENTS)
            starts, counts = [], []
            for ids in encoder.encode([text or "" for text in batch.column("text").to_pylist()]):
                ids += end
                sequences.add(ids)
                starts.append(total)
                counts.append(len(ids) // encoder.kind.itemsize)
                total += counts[-1]
            listed.write_batch(pa.record_batch([batch.column("doc_id"), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())], schema=DOCUMENTS))
            rows += len(counts)
        if sequences is not None:
            sequences.close()
            listed.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": path, "documents": rows, "n_tokens": total}])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    files = keep_table(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, FILES), f"{folder}/list")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame, value: Callable[[np.ndarray], object], kind: str) -> DataFrame:
    """``doc_id, start, n_tokens, value`` of every document in the files; ``value`` gets its ids."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file in frame.itertuples():
                sequences = SequenceFile(f"{file.path}.sequences.arrow")
                listed = pa.ipc.open_file(_open(f"{file.path}.documents.arrow"))
                for number in range(listed.num_record_batches):
                    part = listed.get_batch(number)
                    rows = part.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
                    spans = zip(part.column("start").to_pylist(), part.column("n_tokens").to_pylist())
                    rows["value"] = [value(sequences.ids(start, start + n)) for start, n in spans]
                    yield rows.assign(start=rows["start"] + file.start)

    apart = files.select("path", "start").repartition(max(1, files.count()))
    return apart.mapInPandas(read, f"doc_id long, start long, n_tokens long, value {kind}")


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_file_report(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the files."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    files = write_token_files(docs, scratch_folder(spark, "token-files"), path)
    return read_documents(files, ids_crc32, "long").withColumnRenamed("value", "ids_crc32")
