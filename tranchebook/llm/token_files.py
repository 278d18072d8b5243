"""Token ids of a corpus in compressed binary files.

A file holds the ids of consecutive documents in chunks of fixed size. The
ids of a chunk are transposed into planes, one for each byte (or bit) of an
id, and each plane is compressed with zstandard: the high bytes of many ids
are alike, so they shrink far more on their own. An index at the file's end
has the place of every plane and the documents' ids and lengths.

    file  := b"TPL1" plane* index footer
    index := zstd(JSON: width, bits, chunks [[ids, offset, plane sizes...]],
             sizes of the two arrays that follow) zstd(doc ids) zstd(lengths)
    footer := offset of the index as 8 bytes, little-endian
"""

from __future__ import annotations

import json
import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tranchebook.llm.words import U64, mix, numbered, slices, text_buffer, word_hashes, word_spans

MAGIC = b"TPL1"
CHUNK_IDS = 1 << 17
FILE_IDS = 1 << 23
LEVEL = 3
CACHE_WORDS = 1_500_000
WORDS_AT_ONCE = 500


def to_planes(ids: np.ndarray, width: int, bits: bool = False) -> list[bytes]:
    """The byte planes, or bit planes, of ids of ``width`` bytes, lowest first."""
    raw = ids.astype(f"<u{width}").view(np.uint8).reshape(-1, width)
    if not bits:
        return [raw[:, i].tobytes() for i in range(width)]
    return [np.packbits(raw[:, i] >> b & 1).tobytes() for i in range(width) for b in range(8)]


def from_planes(planes: list[bytes], count: int, width: int, bits: bool = False) -> np.ndarray:
    """The ids whose planes ``to_planes`` made."""
    raw = np.zeros((count, width), np.uint8)
    for i, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        if bits:
            raw[:, i // 8] |= np.unpackbits(values, count=count) << i % 8
        else:
            raw[:, i] = values
    return raw.reshape(-1).view(f"<u{width}").astype(np.uint32)


class FileWriter:
    """Writes one token file; it appears under its name only when complete."""

    def __init__(self, folder: str, name: str, width: int, bits: bool) -> None:
        self.store, root = fs.FileSystem.from_uri(folder)
        self.path = posixpath.join(root, name)
        self.draft = f"{self.path}.{uuid.uuid4().hex}.draft"
        self.width, self.bits = width, bits
        self.out = self.store.open_output_stream(self.draft)
        self.out.write(MAGIC)
        self.chunks: list[list[int]] = []
        self.held: list[np.ndarray] = []
        self.waiting = self.ids = 0
        self.docs: list[tuple[int | None, int]] = []
        self.zstd = zstandard.ZstdCompressor(level=LEVEL)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids)))
        self.held.append(ids)
        self.waiting += len(ids)
        self.ids += len(ids)
        if self.waiting >= CHUNK_IDS:
            self._flush(False)

    def _flush(self, rest: bool) -> None:
        ids = np.concatenate(self.held) if self.held else np.zeros(0, np.uint32)
        whole = len(ids) if rest else len(ids) // CHUNK_IDS * CHUNK_IDS
        for start in range(0, whole, CHUNK_IDS):
            part = ids[start:min(start + CHUNK_IDS, whole)]
            planes = [self.zstd.compress(p) for p in to_planes(part, self.width, self.bits)]
            self.chunks.append([len(part), self.out.tell(), *map(len, planes)])
            for plane in planes:
                self.out.write(plane)
        self.held, self.waiting = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        self._flush(True)
        # A null id is stored as the smallest integer, which no document may have.
        docs = [self.zstd.compress(np.array(x, np.int64).tobytes()) for x in
                ([np.iinfo(np.int64).min if d is None else d for d, _ in self.docs], [n for _, n in self.docs])]
        head = self.zstd.compress(json.dumps({"width": self.width, "bits": self.bits, "chunks": self.chunks,
                                              "arrays": [len(d) for d in docs]}).encode())
        at = self.out.tell()
        self.out.write(b"".join([len(head).to_bytes(8, "little"), head, *docs, at.to_bytes(8, "little")]))
        self.out.close()
        self.store.move(self.draft, self.path)


def read_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a token file in order, read chunk by chunk."""
    store, name = fs.FileSystem.from_uri(path)
    unzstd = zstandard.ZstdDecompressor()
    with store.open_input_file(name) as file:
        size = file.size()
        if file.read_at(4, 0) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        at = int.from_bytes(file.read_at(8, size - 8), "little")
        index = file.read_at(size - 8 - at, at)
        end = 8 + int.from_bytes(index[:8], "little")
        head = json.loads(unzstd.decompress(index[8:end]))
        cut = end + head["arrays"][0]
        docs, lengths = (np.frombuffer(unzstd.decompress(x), np.int64) for x in (index[end:cut], index[cut:]))
        held, next_chunk = np.zeros(0, np.uint32), 0
        for doc, n in zip(docs.tolist(), lengths.tolist(), strict=True):
            parts, have = [held], len(held)
            while have < n:
                count, offset, *sizes = head["chunks"][next_chunk]
                data = file.read_at(sum(sizes), offset)
                cuts = np.cumsum([0, *sizes])
                planes = [unzstd.decompress(data[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                parts.append(from_planes(planes, count, head["width"], head["bits"]))
                have += count
                next_chunk += 1
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield (None if doc == np.iinfo(np.int64).min else doc), held[:n]
            held = held[n:]


class WordEncoder:
    """Encodes whole texts by looking up each word's ids, so a repeated word is encoded once.

    Valid for tokenizers that treat every run without ASCII white space by
    itself and drop the white space, as word-level BPE does.
    """

    def __init__(self, tokenizer_file: str) -> None:
        # Every task has one core, so the tokenizer's own threads would only wait for work.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.bar = self.tokenizer.encode("|", add_special_tokens=False).ids
        # Which ids end a word, where the tokenizer has own ids for that.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False) if suffix else {}
        self.last = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.keys, self.starts, self.sizes = np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.again = np.zeros(0, np.uint32), np.zeros(0, bool)

    def _keep(self, kept: np.ndarray) -> None:
        """Forget all words but those marked."""
        self.keys, starts, self.sizes = self.keys[kept], self.starts[kept], self.sizes[kept]
        self.ids, self.starts = _gather(self.ids, starts, self.sizes)
        self.again = np.zeros(len(self.keys), bool)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word.

        Words are encoded many at a time. Those of letters only are told apart by the ids that end a word,
        others by a bar between them, or they are encoded one by one where a word holds a bar itself.
        """
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = words[start:start + WORDS_AT_ONCE]
            if "".join(part).isalpha():
                found = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, np.uint32)
                last = np.flatnonzero(self.last[found])
                # Every word has such an id, so with as many ids as words each has one.
                if len(last) == len(part) and last[-1] == len(found) - 1:
                    ids.append(found)
                    sizes.append(np.diff(last, prepend=-1))
                    continue
            text = " | ".join([*part, ""])
            if len(self.bar) == 1 and text.count("|") == len(part):
                found = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
                is_bar = found == self.bar[0]
                ids.append(found[~is_bar])
                sizes.append(np.diff(np.flatnonzero(is_bar), prepend=-1) - 1)
            else:
                alone = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
                ids += [np.array(x, np.uint32) for x in alone]
                sizes.append(np.array([len(x) for x in alone], np.int64))
        return np.concatenate(ids), np.concatenate(sizes)

    def learn(self, column: pa.Array, words: np.ndarray, keys: np.ndarray) -> None:
        """Look up the ids of those of the column's distinct words (their numbers and keys) that are not known yet."""
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            new = self.keys[at] != keys
            self.again[at[~new]] = True
            words, keys = words[new], keys[new]
        if not len(words):
            return
        raw, offsets = text_buffer(column)
        starts, stops = (x[words] for x in word_spans(raw, offsets))
        data = raw.tobytes()
        spelled = [data[a:b].decode() for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
        order = sorted(range(len(spelled)), key=[not x.isalpha() for x in spelled].__getitem__)
        ids, sizes = self._encode([spelled[i] for i in order])
        keys = keys[order]
        begin = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, ids])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.starts = np.concatenate([self.starts, begin])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.again = np.concatenate([self.again, np.zeros(len(sizes), bool)])[order]

    def __call__(self, column: pa.Array) -> list[np.ndarray]:
        words, counts = word_hashes(column, fold=False)
        if len(self.keys) > CACHE_WORDS:
            # Words that came again are likely to do so later; if those alone are too many, all go.
            self._keep(self.again & (2 * self.again.sum() <= CACHE_WORDS))
        # Each distinct word is looked up once, in the order of the known ones: far faster than all words in the text's order.
        first, number = numbered(words)
        keys = mix(words[first])
        self.learn(column, first, keys)
        at = np.searchsorted(self.keys, keys)
        sizes = self.sizes[at][number]
        ids, starts = _gather(self.ids, self.starts[at][number], sizes)
        return np.split(ids, np.append(starts, len(ids))[np.cumsum(counts)])[:-1]


def _gather(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``ids`` one after the other, and where each now starts."""
    now = np.cumsum(sizes) - sizes
    return ids[np.arange(int(sizes.sum())) + np.repeat(starts - now, sizes)], now


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process, with the words that earlier tasks looked up.

    Tasks get functions of this module by name but its variables as copies, so only a function finds what is kept here.
    """
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, width: int = 2,
                      bits: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts and write their ids to ``folder`` in ascending order of their document ids.

    Null texts count as empty; ``end_id`` follows every document. Rows without
    an id come first, repeated rows are written each. ``width`` is the number
    of bytes of an id.

    Returns one row per file: ``part`` and ``number`` (their order is the
    documents' order), ``path`` and ``n_ids``. The files are written when the
    result is computed, each under a name of its own partition, so a repeated
    task replaces a file by the same contents.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file)
        part, number, out, done = TaskContext.get().partitionId(), 0, None, []

        def close() -> None:
            out.close()
            done.append({"part": part, "number": number, "path": f"{folder}/{name}", "n_ids": out.ids})

        for batch in batches:
            for rows in slices(batch, "text"):
                for doc, ids in zip(rows.column(0).to_pylist(), encode(rows.column(1)), strict=True):
                    if out is None:
                        name = f"tokens-{part:06d}-{number:06d}.tpl"
                        out = FileWriter(folder, name, width, bits)
                    out.add(doc, np.append(ids, np.uint32(end_id)))
                    if out.ids >= FILE_IDS:
                        close()
                        number, out = number + 1, None
        if out is not None:
            close()
        kind = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("path", pa.string()), ("n_ids", pa.int64())])
        yield pa.RecordBatch.from_pylist(done, kind)

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(write, "part long, number long, path string, n_ids long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of token files as written: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, found = row["start"], []
                for doc, ids in read_file(row["path"]):
                    found.append({"doc_id": doc, "start": start, "n_tokens": len(ids),
                                  "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())})
                    start += len(ids)
                yield pa.RecordBatch.from_pylist(found, pa.schema(
                    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]))

    # One row per file, a few for each gigabyte, so one ordered window and its result are small.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    # The files stay with the partitions that wrote them, so as many tasks read them.
    return (files.select("path").join(F.broadcast(starts), "path").select("path", "start")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
