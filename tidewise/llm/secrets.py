"""Secret scan: known shapes of credentials, and strings that are random by a battery of tests.

Passwords and tokens after a telling name, access keys and long hexadecimal
strings are found by their shape.  Any other long string is tested:

- a name or path may be glued to it, so its parts between separators are tested too;
- its encoding is the smallest alphabet that holds all its characters;
- under that encoding it must look random: evenly used characters (chi-squared),
  as many runs of high and low characters as chance makes, and no correlation
  between neighbours;
- against ordinary writing, measured over all texts, its characters must be too
  unusual for its length.  The level is set by false-discovery control over all
  strings of the corpus, in which longer strings, having more evidence, weigh more.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from math import erfc

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.storage import load, stored
from tidewise.llm.words import text_bytes

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED = 8

#: Strings that are tested for randomness; equals signs are only padding at their end.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{14,}(?:={1,6}(?![A-Za-z0-9+/_=-]))?")
LEAST_TESTED = 20
#: Parts of such a string, between separators of each kind and of any.
PARTS = [re.compile(f"[^{separators}]+") for separators in ("/", "_", r"\-", r"/_\-")]
_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Encodings from the smallest alphabet to the largest.
ALPHABETS = (
    _DIGITS, _DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _DIGITS + _LOWER,
    _DIGITS + _UPPER + _LOWER, _DIGITS + _UPPER + _LOWER + "+/=", _DIGITS + _UPPER + _LOWER + "+/=_-",
)
#: Random characters that are meant to be public: embedded files and checksums of packages.
PUBLIC = re.compile(r"(?:;base64,|\bsha(?:1|256|384|512)-)[A-Za-z0-9+/]+={0,2}")
#: Chance of a random string to fail the battery.
REJECTION = 0.01
#: Share of false ones among the strings reported.
FALSE_DISCOVERIES = 0.01
#: No character counts as rarer than this in ordinary writing.
LEAST_SHARE = 0.001
#: Steps of the logarithm of chances, for counting them over the corpus.
STEPS_PER_UNIT = 10

_PLACE = np.full((len(ALPHABETS), 256), -1, np.int64)
for _k, _alphabet in enumerate(ALPHABETS):
    _PLACE[_k, list(_alphabet.encode())] = range(len(_alphabet))


def upper_tail(z: np.ndarray) -> np.ndarray:
    """Chance of a normal variable above each value."""
    return np.array([0.5 * erfc(x / 2**0.5) for x in np.clip(z, -37, 37)])


def randomness(strings: list[bytes]) -> np.ndarray:
    """The chance that random strings of the inferred encodings look less random than these."""
    lengths = np.array([len(s) for s in strings])
    codes = np.frombuffer(b"".join(strings), np.uint8)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    row = np.repeat(np.arange(len(strings)), lengths)
    fits = np.array([np.logical_and.reduceat(place[codes] >= 0, starts) for place in _PLACE])
    encoding = fits.argmax(0)
    size = np.array([len(a) for a in ALPHABETS])[encoding]
    place = _PLACE[encoding[row], codes]

    squares = np.bincount(np.unique(row * 256 + codes) // 256, np.unique(row * 256 + codes, return_counts=True)[1] ** 2.0, len(strings))
    uneven = (squares * size / lengths - lengths - (size - 1)) / np.sqrt(2 * (size - 1) * (1 - 1 / lengths))

    high = place >= size[row] / 2
    change = np.zeros(len(codes), bool)
    change[1:] = high[1:] != high[:-1]
    change[starts] = False
    runs = 1 + np.add.reduceat(change, starts, dtype=np.int64)
    above = np.add.reduceat(high, starts, dtype=np.int64)
    pairs = 2.0 * above * (lengths - above)
    spread = np.sqrt(np.maximum(pairs * (pairs - lengths), 0) / (lengths**2 * (lengths - 1.0)))
    odd_runs = np.where(spread > 0, np.abs(runs - pairs / lengths - 1) / np.maximum(spread, 1e-9), 37)

    centred = place - np.add.reduceat(place, starts)[row] / lengths[row]
    product = np.zeros(len(codes))
    product[1:] = centred[1:] * centred[:-1]
    product[starts] = 0
    correlation = np.add.reduceat(product, starts) / np.maximum(np.add.reduceat(centred**2, starts), 1e-9)
    linked = np.abs(correlation + 1 / lengths) * np.sqrt(lengths)

    chances = [upper_tail(uneven), 2 * upper_tail(odd_runs), 2 * upper_tail(linked)]
    return np.minimum(1, 3 * np.minimum.reduce(chances))


def ordinariness(strings: list[bytes], shares: np.ndarray) -> np.ndarray:
    """Natural logarithm of the chance that ordinary writing of the same length has as unusual characters."""
    lengths = np.array([len(s) for s in strings])
    row = np.repeat(np.arange(len(strings)), lengths)
    cells, counts = np.unique(row * 256 + np.frombuffer(b"".join(strings), np.uint8), return_counts=True)
    distance = np.bincount(cells // 256, counts**2 / shares[cells % 256], len(strings)) / lengths - lengths
    kinds = np.count_nonzero(shares)
    spread = np.sqrt(2 * (kinds - 1) + (np.sum(1 / shares[shares > 0]) - kinds**2 - 2 * kinds + 2) / lengths)
    z = (distance - (kinds - 1)) / spread
    # The tail of the normal distribution, by its usual bound where it is too small for a double.
    far = np.maximum(z, 5)
    return np.where(z > 5, -(far**2) / 2 - np.log(far * (2 * np.pi) ** 0.5), np.log(upper_tail(np.minimum(z, 5))))


def character_shares(docs: DataFrame) -> np.ndarray:
    """How often ordinary writing uses each character of :data:`CANDIDATE`, over all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            total += np.bincount(text_bytes(batch.column(0))[0], minlength=256)
        yield pa.record_batch([pa.array(range(256), pa.int64()), pa.array(total)], ["byte", "times"])

    rows = docs.select("text").mapInArrow(counted, "byte long, times long").groupBy("byte").agg(F.sum("times").alias("times")).collect()
    shares = np.zeros(256)
    for row in rows:
        shares[row["byte"]] = row["times"]
    shares[_PLACE[-1] < 0] = 0
    shares = np.where(_PLACE[-1] >= 0, np.maximum(shares / max(shares.sum(), 1), LEAST_SHARE), 0)
    return shares / shares.sum()


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each string with the shape of a credential, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def merged(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def touches(covered: tuple[list[int], list[int]], start: int, end: int) -> bool:
    """Whether a span shares a character with one of the stretches."""
    before = bisect_left(covered[0], end)
    return before > 0 and covered[1][before - 1] > start


def tested_parts(string: str) -> list[tuple[int, int]]:
    """Start and end of a string and of all its parts that are long enough to be tested."""
    spans = {(0, len(string))} | {m.span() for part in PARTS for m in part.finditer(string)}
    return sorted((start, end) for start, end in spans if end - start >= LEAST_TESTED)


def least_likely(tests: list[dict]) -> None:
    """Mark as ``kept`` the random strings that overlap no other of a smaller chance."""
    taken = bytearray(max((t["end"] for t in tests), default=0))
    for t in sorted(tests, key=lambda t: (t["step"], t["start"] - t["end"], t["start"])):
        t["kept"] = t["step"] <= 0 and 1 not in taken[t["start"] : t["end"]]
        if t["kept"]:
            taken[t["start"] : t["end"]] = b"\1" * (t["end"] - t["start"])


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """All secrets found in each document.

    ``docs`` has ``doc_id`` and ``text`` (null: empty).  Returns one row per input row:
    ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``, ``base_sha256`` (a checksum of
    the spans found by shape) and ``spans``, all of them as ``kind:start:end`` joined
    by commas, by start and kind, in characters.  Random strings that touch a
    span found by shape are not reported again, nor are those of :data:`PUBLIC`.
    """
    shares = character_shares(docs)
    span = "struct<start:long,kind:long,end:long>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, strings, places = [], [], []
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                spans = known_secrets(text)
                base.append(spans)
                covered = merged([(start, end) for start, _, end in spans] + [m.span() for m in PUBLIC.finditer(text)])
                for m in CANDIDATE.finditer(text):
                    for first, last in tested_parts(m[0]):
                        place = (row, m.start() + first, m.start() + last)
                        if not touches(covered, *place[1:]):
                            strings.append(m[0][first:last].encode())
                            places.append(place)
            tested: list[list[dict]] = [[] for _ in base]
            if strings:
                length = np.array([len(s) for s in strings])
                chance = ordinariness(strings, shares) - np.log(length / 32)
                step = np.clip(np.floor(chance * STEPS_PER_UNIT), -(10**6), 0).astype(int)
                passed = randomness(strings) >= REJECTION
                for (row, start, end), s, ok in zip(places, step.tolist(), passed.tolist()):
                    tested[row].append({"start": start, "end": end, "step": s if ok else 1})
                for tests in tested:
                    least_likely(tests)
            counts = [pa.array([sum(kind == k for _, kind, _ in spans) for spans in base], pa.int64()) for k in range(3)]
            sums = [hashlib.sha256(written(spans).encode()).hexdigest() for spans in base]
            shaped = pa.array([[{"start": s, "kind": k, "end": e} for s, k, e in spans] for spans in base],
                              pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())])))
            others = pa.array(tested, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("step", pa.int64()), ("kept", pa.bool_())])))
            yield pa.record_batch([batch.column(0), *counts, pa.array(sums), shaped, others],
                                  ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "shaped", "tested"])

    fields = f"""doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string,
        shaped array<{span}>, tested array<struct<start:long,end:long,step:long,kept:boolean>>"""
    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, fields), "secret-spans")
    level = discovery_level(rows)
    random = F.transform(
        F.filter("tested", lambda x: x["kept"] & (x["step"] <= level)),
        lambda x: F.struct(x["start"].alias("start"), F.lit(3).cast("long").alias("kind"), x["end"].alias("end")),
    )
    names = F.array(*map(F.lit, KINDS))
    one = lambda x: F.concat_ws(":", names[x["kind"].cast("int")], x["start"], x["end"])
    spans = F.array_join(F.transform(F.array_sort(F.concat("shaped", random)), one), ",")
    return rows.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", spans.alias("spans"))


def discovery_level(rows: DataFrame) -> int:
    """The largest step at which the expected share of false discoveries is still small enough."""
    tests = rows.select(F.explode("tested").alias("test")).select("test.step", "test.kept")
    steps = tests.groupBy("step").agg(F.count(F.lit(1)).alias("tests"), F.count_if("kept").alias("kept")).orderBy("step").collect()
    total, found, level = sum(r["tests"] for r in steps), 0, -(10**9)
    for row in steps:
        found += row["kept"]
        if row["step"] <= 0 and total * np.exp((row["step"] + 1) / STEPS_PER_UNIT) <= FALSE_DISCOVERIES * found:
            level = row["step"]
    return level


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document."""
    return secret_spans(load(spark, tables_dir, "documents"))
