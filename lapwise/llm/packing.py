"""Packing tokenised documents into as few sequences of a fixed length as possible, by linear grouping.

Where a piece of text goes depends on its number of tokens alone, so the plan
is made from a histogram of lengths, which has at most one row per token of a
sequence however large the corpus is.

1. Large lengths are ranked and divided into groups of equal cardinality.  Each
   is rounded up to the largest of its group, which leaves few sizes.
2. A linear program over all configurations (ways to fill a sequence with these
   sizes) says how often to use each of them.
3. Actual documents take the places of the rounded ones.
4. Small lengths go best-fit into the room that remains, largest first.

Spark then numbers the documents of each length in parallel, and a document's
number tells its sequence and its place there.
"""

import json
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from struct import pack as pack_ids

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapwise.llm.corpus import read, store
from lapwise.llm.sharding import number_rows

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# A length is large if fewer than this many of it fit into a sequence.
LARGE_PER_SEQUENCE = 4
# Large lengths form this many groups.  Groups of fewer documents would lose more by rounding than they gain.
GROUPS = 20
GROUP_DOCUMENTS = 50
# Each worker remembers the tokens of at most this many words of at most this many bytes.
KNOWN_WORDS = 300_000
KNOWN_BYTES = 64
# Words of these characters are the same before and after Unicode normalisation.
PLAIN = re.compile("[!-~\u00C0-\u00FF]+")
# Byte-level vocabularies spell printable bytes as their Latin-1 character, and the others as those from U+0100 on.
UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(UNPRINTABLE)}


class WordTokens(dict):
    """The token ids of each word as little-endian 32-bit numbers.

    This serves tokenizers that drop white space and cut words by a pattern, as
    BPE with word ends does: a text's ids are then those of its words, and a
    word's ids those of its parts.  Few parts are new, even in a corpus full of
    new words.  Words with special tokens or beyond Latin-1 are never cut here.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        cutting = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.parts_of = regex.compile(cutting).findall
        self.tokenize = self.tokenizer.model.tokenize
        self.parts = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if len(word) > KNOWN_BYTES or "<|" in text or not PLAIN.fullmatch(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = pack_ids(f"<{len(ids)}I", *ids)
        else:
            ids = b""
            for part in self.parts_of(text.lower()):
                known = self.parts.get(part)
                if known is None:
                    found = self.tokenize(part.encode().decode("latin-1").translate(BYTE_LETTERS))
                    known = self.parts[part] = pack_ids(f"<{len(found)}I", *[token.id for token in found])
                ids += known
        if len(self.parts) > KNOWN_WORDS:
            self.parts.clear()
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(word) <= KNOWN_BYTES:
            self[word] = ids
        return ids


@cache
def word_tokens(path: str) -> WordTokens:
    """One per worker, so that later batches and tasks know the words of earlier ones."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Documents as token ids, cut only where they are longer than ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids, the piece's ids as
    little-endian unsigned 32-bit numbers.  ``end_id`` ends each document.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(tokenizer_path)
        for batch in batches:
            whole = [b"".join([*map(tokens.__getitem__, (data or b"").split()), end]) for data in batch["data"]]
            counts = np.array([-(-len(ids) // (4 * capacity)) for ids in whole], dtype=np.int64)
            pieces = [ids[at:at + 4 * capacity] for ids in whole for at in range(0, len(ids), 4 * capacity)]
            piece = np.arange(len(pieces)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pd.DataFrame({"doc_id": batch["doc_id"].repeat(counts).array, "piece": piece, "start": piece * capacity,
                                "length": [len(ids) // 4 for ids in pieces], "ids": pieces})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("data")).mapInPandas(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


@dataclass
class Sequences:
    """A number of sequences that all hold the same lengths: (length, copies) each, in order."""

    count: int
    room: int
    held: list[tuple[int, int]] = field(default_factory=list)

    def with_more(self, count: int, length: int, copies: int) -> "Sequences":
        """``count`` of these sequences after adding ``copies`` of a length."""
        held = [*self.held, (length, copies)] if length * copies else self.held
        return Sequences(count, self.room - length * copies, held)


def configurations(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Every way to fill a sequence with ``sizes``: one row each, with the number of copies of every size."""
    rows, room = np.zeros((1, 0), dtype=np.int64), np.array([capacity])
    for size in sizes:
        most = room // size + 1
        copies = np.arange(most.sum()) - np.repeat(np.cumsum(most) - most, most)
        rows = np.column_stack([np.repeat(rows, most, axis=0), copies])
        room = np.repeat(room, most) - copies * size
    return rows


def fewest_sequences(ways: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The configurations to use and how often, so that their fractional sum is lowest and covers ``wanted``.

    Revised simplex: the basis starts with configurations of a single size, and
    takes in the one of highest value until none is worth more than a sequence.
    """
    single = ways[(ways > 0).sum(1) == 1]
    basis = np.stack([single[np.argmax(single[:, i])] for i in range(len(wanted))]).astype(float)
    for _ in range(100 * len(wanted)):
        values = ways @ np.linalg.solve(basis, np.ones(len(wanted)))
        if values.max() <= 1 + 1e-9:
            break
        new = ways[np.argmax(values)].astype(float)
        times, change = np.linalg.solve(basis.T, wanted), np.linalg.solve(basis.T, new)
        ratios = np.where(change > 1e-9, np.maximum(times, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[np.argmin(ratios)] = new
    return basis.astype(np.int64), np.linalg.solve(basis.T, wanted)


def take(queue: list[list[int]], count: int) -> list[tuple[int, int]]:
    """Remove ``count`` documents from the front of a queue of [length, count] runs; length 0 stands for none left."""
    taken = []
    while count and queue:
        length, available = queue[0]
        used = min(count, available)
        taken.append((length, used))
        queue[0][1] -= used
        count -= used
        if used == available:
            queue.pop(0)
    return taken + [(0, count)] * (count > 0)


def group_large(lengths: dict[int, int], capacity: int) -> tuple[list[Sequences], Counter]:
    """Sequences of large documents by linear grouping, and the few documents that fractions leave over."""
    total = sum(lengths.values())
    if total < GROUPS * GROUP_DOCUMENTS:
        return [], Counter(lengths)
    queues, rank = defaultdict(list), 0
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            group = rank * GROUPS // total
            used = min(left, -(-(group + 1) * total // GROUPS) - rank)
            queues[group].append([length, used])
            rank, left = rank + used, left - used
    groups = [queues[g] for g in sorted(queues)]
    sizes = np.array([queue[0][0] for queue in groups])
    wanted = np.array([sum(n for _, n in queue) for queue in groups], dtype=float)
    packed = []
    for way, times in zip(*fewest_sequences(configurations(sizes, capacity), wanted)):
        count = int(times + 1e-6)
        columns = [take(groups[g], count) for g in np.repeat(np.arange(len(sizes)), way)] if count else []
        ends = [np.cumsum([n for _, n in column]) for column in columns]
        # Between two ends of runs, all sequences hold the same actual lengths.
        cuts = np.unique(np.concatenate([[0], *ends])) if columns else np.zeros(1)
        for low, high in zip(cuts, cuts[1:]):
            held = Counter(column[np.searchsorted(end, low, side="right")][0] for column, end in zip(columns, ends))
            held.pop(0, None)
            packed.append(Sequences(int(high - low), capacity - sum(size * n for size, n in held.items()), list(held.items())))
    rest = Counter()
    for queue in groups:
        for length, n in queue:
            rest[length] += n
    return packed, rest


def best_fit(packed: list[Sequences], lengths: dict[int, int], capacity: int) -> list[Sequences]:
    """Put every length, largest first, where it leaves the least room; equal sequences are filled together."""
    by_room = defaultdict(list)
    is_open = np.zeros(capacity + 1, dtype=bool)

    def add(some: Sequences) -> None:
        if some.count:
            by_room[some.room].append(some)
            is_open[some.room] = True

    for some in packed:
        add(some)
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            if is_open[length:].any():
                room = length + int(np.argmax(is_open[length:]))
                target = by_room[room].pop()
                is_open[room] = bool(by_room[room])
            else:
                target = Sequences(-(-left // (capacity // length)), capacity)
            each = target.room // length
            full = min(target.count, left // each)
            left -= full * each
            add(target.with_more(full, length, each))
            if full < target.count:
                add(target.with_more(1, length, left))
                add(target.with_more(target.count - full - 1, length, 0))
                left = 0
    return [some for same_room in by_room.values() for some in same_room]


def plan(lengths: dict[int, int], capacity: int = CAPACITY) -> list[Sequences]:
    """How to pack a histogram of lengths (each from 1 to ``capacity``) into few sequences."""
    large = {length: n for length, n in lengths.items() if length * LARGE_PER_SEQUENCE > capacity}
    packed, rest = group_large(large, capacity)
    return best_fit(packed, rest + Counter({length: n for length, n in lengths.items() if length not in large}), capacity)


def places(planned: list[Sequences]) -> np.ndarray:
    """The plan by length: rows (length, first number, copies in a sequence, first sequence, offset), sorted."""
    rows, numbered, sequence = [], Counter(), 0
    for some in planned:
        offset = 0
        for length, copies in some.held:
            rows.append((length, numbered[length], copies, sequence, offset))
            numbered[length] += copies * some.count
            offset += length * copies
        sequence += some.count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the plan finds.

    ``docs`` has doc_id and text; other columns are ignored.  Returns the rows
    of ``token_pieces`` with checksum (CRC-32 of ids), sequence_id and offset,
    the piece's place in its sequence.  Null, empty and blank texts consist of
    ``end_id`` alone.  Repeated rows are packed one by one.  An empty table
    gives no sequences.
    """
    pieces = store(token_pieces(docs, tokenizer_path, capacity, end_id).withColumn("checksum", F.crc32("ids")), "token_pieces")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = places(plan(lengths, capacity))
    keyed = pieces.withColumn("row_hash", F.xxhash64("doc_id", "piece", "checksum")).withColumnRenamed("piece", "piece_no")
    numbered = number_rows(keyed, "length", "row_hash", "number")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        # Lengths and numbers fit into one sort key: no length has 2**48 documents.
        row = table[np.searchsorted((table[:, 0] << 48) + table[:, 1], (length.to_numpy() << 48) + number.to_numpy(), side="right") - 1]
        turn = number.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + turn // row[:, 2], "offset": row[:, 4] + turn % row[:, 2] * row[:, 0]})

    return (numbered.withColumn("place", place("length", "number")).withColumnRenamed("piece_no", "piece")
            .select(*pieces.columns, "place.*"))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids, and documents, an array of (offset, length, doc_id, piece)."""
    ordered = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))).alias("pieces"))
    return ordered.select(
        "sequence_id", F.reduce("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
        F.transform("pieces", lambda p: F.struct(p["offset"], p["length"], p["doc_id"], p["piece"])).alias("documents"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens go; the tokenizer's folder defaults to the environment variable TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(read(spark, data_dir, "documents"), path).select(
        "doc_id", "piece", "start", "length", F.col("checksum").alias("ids_crc32"), "sequence_id", "offset")
