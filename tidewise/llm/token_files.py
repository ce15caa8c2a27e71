"""Token files for training: equal-length sequences in Arrow's stream format.

The tokens of all texts, each followed by an end token, form one stream in the
order of the document numbers.  Every file holds a part of it, cut into
sequences of equal length, with a mask that is false on the padding after the
last token.  Both are fixed-size lists in record batches of equal size, so any
sequence lies at a known place, and a memory-mapped file is read without copying.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewise import session
from tidewise.llm.storage import load, stored

SEQUENCE_TOKENS = 2048
#: Sequences in a record batch.
BATCH_SEQUENCES = 128
END_TOKEN = 1
#: Encoded words that a Python worker remembers.
REMEMBERED_WORDS = 800_000
#: Marks that are a piece of their own, one or several, where a word ends with them.
CLOSING_MARKS = ".,;:!?$%&*#"


class Encoder:
    """Encodes texts word by word and remembers each word's tokens.

    This gives the tokens of the whole text for tokenizers that never join what
    a space or line feed separates.
    """

    _made: dict[str, Encoder] = {}

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {"": b""}
        self.firm: dict[str, bool] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: By token, whether it ends a run of letters; None if the tokenizer does not mark that.
        self.ends: np.ndarray | None = None
        if suffix:
            vocabulary = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    @classmethod
    def of(cls, path: str) -> Encoder:
        """The encoder of this process for a tokenizer file; later tasks use its memory again."""
        if path not in cls._made:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
            cls._made[path] = cls(path)
        return cls._made[path]

    def tokens(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        known = self.known
        missing = set(words).difference(known)
        if missing:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                missing = set(words)
            self.learn(missing)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), self.dtype)

    def stays_firm(self, character: str) -> bool:
        """Whether a character still ends in a letter or digit once normalised, not in a mark that joins what follows."""
        if character not in self.firm:
            normalizer = self.tokenizer.normalizer
            normal = normalizer.normalize_str(character) if normalizer and character.isalnum() else character
            self.firm[character] = normal[-1:].isalnum()
        return self.firm[character]

    def learn(self, words: set[str]) -> None:
        """Encode new words; closing marks after a letter or digit that stays one are a piece of their own."""
        new, marked = set(words), []
        for word in words:
            start = word.rstrip(CLOSING_MARKS)
            if start and len(start) < len(word) and self.stays_firm(start[-1]):
                marked.append((word, start, word[len(start) :]))
                new.remove(word)
        new.update(*(parts[1:] for parts in marked))
        new = new.difference(self.known)
        plain = [w for w in new if w.isalpha()] if self.ends is not None else []
        if plain and self.learn_plain(plain):
            new.difference_update(plain)
        if new:
            rest = list(new)
            found = self.tokenizer.encode(rest, is_pretokenized=True, add_special_tokens=False)
            self.remember(rest, found.ids, np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(rest) + 1)))
        for word, start, marks in marked:
            self.known[word] = self.known[start] + self.known[marks]

    def learn_plain(self, words: list[str]) -> bool:
        """Encode words of letters as one text, which is faster; false if that does not tell them apart.

        Every word ends with at least one marked token, so with as many of these as
        words, each belongs to one word.
        """
        ids = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids
        last = np.flatnonzero(self.ends[ids])
        if len(last) != len(words) or last[-1] != len(ids) - 1:
            return False
        self.remember(words, ids, np.concatenate([[0], last + 1]))
        return True

    def remember(self, words: list[str], ids: list[int], places: np.ndarray) -> None:
        """Keep each word's tokens, which lie between two successive ``places`` of ``ids``."""
        tokens, bounds = np.array(ids, self.dtype).tobytes(), (places * self.dtype.itemsize).tolist()
        self.known.update(zip(words, [tokens[a:b] for a, b in zip(bounds, bounds[1:])]))


class SequenceWriter:
    """Writes a stream of tokens as one file of equal-length sequences."""

    def __init__(self, uri: str, dtype: np.dtype):
        store, path = pyarrow.fs.FileSystem.from_uri(uri)
        self.dtype, self.waiting, self.count = dtype, [], 0
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("tokens", pa.list_(kind, SEQUENCE_TOKENS)), ("mask", pa.list_(pa.bool_(), SEQUENCE_TOKENS))])
        self.sink = store.open_output_stream(path)
        self.writer = pa.ipc.new_stream(self.sink, self.schema)

    def add(self, tokens: np.ndarray) -> None:
        self.waiting.append(tokens)
        self.count += len(tokens)
        if self.count >= SEQUENCE_TOKENS * BATCH_SEQUENCES:
            self.write(BATCH_SEQUENCES)

    def write(self, multiple: int) -> None:
        """Write all waiting tokens that fill ``multiple`` sequences, in batches of the usual size."""
        tokens = np.concatenate([np.zeros(0, self.dtype), *self.waiting])
        step = SEQUENCE_TOKENS * BATCH_SEQUENCES
        end = len(tokens) // (SEQUENCE_TOKENS * multiple) * SEQUENCE_TOKENS * multiple if multiple > 1 else len(tokens)
        for start in range(0, end, step):
            part = tokens[start : min(start + step, end)]
            padding = -len(part) % SEQUENCE_TOKENS
            mask = np.arange(len(part) + padding) < len(part)
            arrays = [np.concatenate([part, np.zeros(padding, self.dtype)]), mask]
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), SEQUENCE_TOKENS) for x in arrays]
            self.writer.write_batch(pa.record_batch(lists, schema=self.schema))
        self.waiting, self.count = [tokens[end:].copy()], len(tokens) - end

    def close(self) -> None:
        if self.count:
            self.write(1)
        self.writer.close()
        self.sink.close()


class SequenceReader:
    """Random access to the tokens and sequences of one file."""

    def __init__(self, uri: str):
        store, path = pyarrow.fs.FileSystem.from_uri(uri)
        local = isinstance(store, pyarrow.fs.LocalFileSystem)
        source = pa.memory_map(path) if local else store.open_input_file(path)
        self.batches = list(pa.ipc.open_stream(source))

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens and the mask of one sequence."""
        batch = self.batches[number // BATCH_SEQUENCES]
        row = batch.slice(number % BATCH_SEQUENCES, 1)
        tokens, mask = (row.column(k).flatten().to_numpy(zero_copy_only=not k) for k in (0, 1))
        return tokens, mask

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` tokens of the stream in this file, from the ``start``-th on."""
        step, found = SEQUENCE_TOKENS * BATCH_SEQUENCES, []
        while count > 0:
            flat = self.batches[start // step].column(0).flatten().to_numpy()
            found.append(flat[start % step : start % step + count])
            start, count = start + len(found[-1]), count - len(found[-1])
        return found[0] if len(found) == 1 else np.concatenate([np.zeros(0, np.uint32), *found])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode every text and write the files; returns where each document lies in them.

    ``docs`` has ``doc_id`` and ``text``; null is an empty text, which is only an end
    token.  ``tokenizer`` is a file of the ``tokenizers`` library that every
    executor can open, ``folder`` a URI that all can write to.  Returns
    ``doc_id``, ``part`` (files in order), ``file``, ``first`` (tokens before it in the
    file) and ``n_tokens``.  Rows with equal numbers follow one another in any order.
    A file that a lost or repeated task left behind is in no returned row.
    """
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder.of(tokenizer), TaskContext.get().partitionId()
        file, writer, first = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow", None, 0
        end = np.array([END_TOKEN], encoder.dtype)
        for batch in batches:
            writer = writer or SequenceWriter(file, encoder.dtype)
            counts = []
            for text in batch.column(1):
                tokens = encoder.tokens(text.as_py() or "")
                writer.add(tokens)
                writer.add(end)
                counts.append(len(tokens) + 1)
            starts = first + np.cumsum([0, *counts])
            first, rows = int(starts[-1]), batch.num_rows
            yield pa.record_batch(
                [batch.column(0), pa.array([part] * rows, pa.int64()), pa.array([file] * rows, pa.string()), pa.array(starts[:-1]), pa.array(counts, pa.int64())],
                ["doc_id", "part", "file", "first", "n_tokens"],
            )
        if writer:
            writer.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").orderBy("doc_id")
    return stored(ordered.mapInArrow(write, "doc_id long, part long, file string, first long, n_tokens long"), "token-index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Each document's tokens as the files have them: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32``, a checksum of the tokens as
    little-endian unsigned 32-bit integers."""
    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, reader = None, None
        for batch in batches:
            sums = []
            for name, first, count in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                if name != file:
                    file, reader = name, SequenceReader(name)
                sums.append(zlib.crc32(reader.tokens(first, count).astype("<u4").tobytes()))
            yield pa.record_batch(
                [batch.column(0), batch.column(4), batch.column(3), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    placed = index.join(offsets, "part").select("doc_id", "file", "first", "n_tokens", (F.col("offset") + F.col("first")).alias("start"))
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files in the shared work folder and read them back.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    return packed(load(spark, tables_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """:func:`write_token_files` with the usual tokenizer and folder, then :func:`read_token_files`."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = session.work_dir(docs.sparkSession, "token-files")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_token_files(write_token_files(docs, tokenizer, folder))
