"""Packing of tokenised documents into fixed-length training sequences with little padding.

Documents are cut into full sequences and one shorter rest each. Fitting the
rests together is a cutting-stock problem over a short histogram of lengths: a
linear program chooses how often to use each pattern of lengths, and new
patterns are generated by a knapsack search as long as they improve it. The
rounded patterns are then filled with the documents by rank, so Spark never
has to compare documents with each other.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workpulse.llm.shared import numbered, read_table, stored, texts

#: Tokens in a sequence.
SEQUENCE = 2048
#: Lengths are rounded up to this step in the patterns: at most 7 tokens lost per piece, 256 lengths in all.
STEP = 8
#: Id that ends each document.
END = 1
#: Bytes of text encoded at once.
TEXT_BYTES = 8_000_000
#: Words after which a Python worker sorts out what it remembers.
KEPT_WORDS = 300_000
#: Words of Western letters, digits and marks. Apostrophes, "<" and "|" can open contractions and special tokens.
PLAIN = re.compile(r"[!-&(-;=-{}~À-ÖØ-öø-ÿ]+")
#: What the vocabulary takes apart in a lower-cased plain word.
PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder(dict):
    """Token ids of texts as little-endian 32-bit bytes, remembered word by word.

    The vocabulary drops white space and never joins characters across it, so a
    text's ids are those of its words in a row. It also lower-cases, and takes
    runs of letters, single digits and runs of marks apart. ``PLAIN`` words need no
    other rule, so only their parts are remembered, which go straight to the merge
    table; all other words take the whole way. When ``KEPT_WORDS`` words have come
    together, those not met since the last time are forgotten.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        # The merge table spells each byte as one character: itself if printable, else the next from 256 on.
        printable = set(pre_tokenizers.ByteLevel.alphabet())
        self.spelling = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if chr(b) not in printable)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; every distinct word is looked up once a call."""
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        known = pa.array([self[word] for word in coded.dictionary.to_pylist()], pa.large_binary())
        ids = pa.ListArray.from_arrays(words.offsets, known.take(coded.indices))
        return pc.binary_join(ids, pa.scalar(b"", pa.large_binary())).to_pylist()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if not PLAIN.fullmatch(word):
                found = self.tokenizer.encode(word, add_special_tokens=False).ids
            else:
                parts = PARTS.findall(word.lower())
                if parts != [word]:
                    return b"".join([self[part] for part in parts])
                spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.spelling)
                found = [token.id for token in self.merges.tokenize(spelled)]
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def token_pieces(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens``: each document cut at multiples of the sequence length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy())
            starts = np.unique(sizes // TEXT_BYTES, return_index=True)[1].tolist()
            for first, end in pairwise([*starts, batch.num_rows]):
                part = batch.slice(first, end - first)
                rows, numbers = [], []
                for row, ids in enumerate(encoder.encode(part.column(1).to_pylist())):
                    ids += np.array([END], dtype="<u4").tobytes()
                    for start in range(0, len(ids), 4 * SEQUENCE):
                        piece = ids[start : start + 4 * SEQUENCE]
                        rows.append(row)
                        numbers.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                columns = [part.column(0).take(pa.array(rows, pa.int64()))]
                columns += [pa.array(c, pa.int64()) for c in zip(*numbers)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
                # Workers live on after their task, and Arrow would keep the memory of the largest chunk.
                pa.default_memory_pool().release_unused()

    rows = texts(documents)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``capacity`` with pieces of length 1, 2, ... (knapsack by dynamic programming)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        # Piece of length k on top of the best filling of the room left.
        totals = values[:room] + best[room - 1 :: -1][:room]
        k = int(np.argmax(totals))
        if totals[k] > best[room - 1] + 1e-12:
            best[room], last[room] = totals[k], k + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(values), dtype=np.int64), capacity
    while room > 0:
        if last[room]:
            pattern[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return float(best[capacity]), pattern


def cutting_patterns(demand: np.ndarray, max_steps: int = 20_000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every piece has a place.

    ``demand[k]`` pieces have length ``k + 1``; a sequence has room for
    ``len(demand)``. Column generation solves the linear program: its prices
    rate the lengths, and the best filling at those prices enters while it is
    worth more than one sequence. Use counts are rounded down; what is left over
    is less than one filling per pattern and is packed longest first.
    """
    capacity = len(demand)
    used = np.flatnonzero(demand)
    size = len(used)
    if not size:
        return []
    columns = np.zeros((capacity, size), dtype=np.int64)
    columns[used, np.arange(size)] = capacity // (used + 1)
    inverse = np.diag(1.0 / columns[used, np.arange(size)])
    amounts, costs = inverse @ demand[used].astype(float), np.ones(size)
    for _ in range(max_steps):
        prices = np.zeros(capacity)
        prices[used] = costs @ inverse
        if prices.min() < -1e-9:
            # A length with a negative price may have places to spare.
            entering, cost = np.zeros(capacity, dtype=np.int64), 0.0
            entering[int(np.argmin(prices))] = -1
        else:
            worth, entering = best_pattern(prices, capacity)
            cost = 1.0
            if worth <= 1 + 1e-7:
                break
        change = inverse @ entering[used]
        limits = np.full(size, np.inf)
        grows = change > 1e-9
        limits[grows] = amounts[grows] / change[grows]
        out = int(np.argmin(limits))
        amounts = np.maximum(amounts - limits[out] * change, 0)
        amounts[out] = limits[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out], columns[:, out], costs[out] = row, entering, cost
    left, plan = demand.astype(np.int64).copy(), []
    for column, amount, cost in zip(columns.T, amounts, costs):
        if cost and (times := int(amount + 1e-6)):
            plan.append((column.copy(), times))
            left -= times * column
    left = np.maximum(left, 0)
    while left.any():
        pattern, room = np.zeros(capacity, dtype=np.int64), capacity
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], room // (k + 1))
            room -= pattern[k] * (k + 1)
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left -= times * pattern
    return plan


def places(plan: list[tuple[np.ndarray, int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per length: the first rank, first sequence and pieces per sequence of each pattern that holds it."""
    first_sequence = np.cumsum([0] + [times for _, times in plan])
    out = {}
    for k in range(len(plan[0][0]) if plan else 0):
        holding = [(i, int(p[k]), n) for i, (p, n) in enumerate(plan) if p[k]]
        if holding:
            per = np.array([h[1] for h in holding])
            ranks = np.cumsum([0] + [h[1] * h[2] for h in holding])[:-1]
            out[k + 1] = ranks, first_sequence[[h[0] for h in holding]], per
    return out


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Deal every token of every document to a sequence of at most 2048 tokens.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. A NULL or empty text is its end token alone;
    repeated rows are packed each; an empty table gives no rows.
    """
    with open(tokenizer_path or tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    pieces = stored(token_pieces(documents, definition), "pieces")
    pieces = pieces.withColumn("steps", F.ceil(F.col("length") / STEP).cast("int"))
    demand = np.zeros(SEQUENCE // STEP, dtype=np.int64)
    for steps, count in pieces.groupBy("steps").count().collect():
        demand[steps - 1] = count
    table = places(cutting_patterns(demand))

    @F.pandas_udf("long")
    def sequence_of(steps, rank):
        import pandas as pd

        out = np.zeros(len(steps), dtype=np.int64)
        for k in steps.unique():
            ranks, sequences, per = table[int(k)]
            mine = (steps == k).to_numpy()
            r = rank.to_numpy()[mine]
            pattern = np.searchsorted(ranks, r, side="right") - 1
            out[mine] = sequences[pattern] + (r - ranks[pattern]) // per[pattern]
        return pd.Series(out)

    ranked = numbered(pieces, ["steps"], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"], "rank")
    placed = ranked.withColumn("sequence_id", sequence_of("steps", "rank"))
    before = (
        Window.partitionBy("sequence_id").orderBy(F.desc("steps"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    )
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
