"""Scores of texts under a word bigram model with deleted interpolation.

The probability of a word mixes three estimates: its share after the word
before, its share of all words, and a uniform floor. How far to trust each
depends on how often the context was seen, so the mixture weights are learned
per bucket of context frequency, by expectation-maximisation on the counted
documents, with each token's own occurrence deleted from the counts that judge
it. Held-out documents have no part in the model.

Counting and looking up are one exchange. Texts are handled in parts of
documents; each part sends its distinct words and word pairs, with its counts,
to the buckets that own those words, and each bucket answers with the corpus
totals. No count table is ever held or sent as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import count, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from xxhash import xxh64_intdigest

from workpulse.llm.shared import read_table, stored, texts

#: Documents in a part, and per bucket of words.
PART_DOCUMENTS, BUCKET_DOCUMENTS = 2500, 4000
#: Every HELD_OUT_PARTS-th document by checksum of its id is kept out of the counts.
HELD_OUT_PARTS, HELD_OUT = 7, 2
#: Buckets of context frequency: 0, 1, 2 to 3, 4 to 7 and so on.
FREQUENCY_BUCKETS = 48
END = xxh64_intdigest(b"", 1)
START = 0x5D
#: Bytes of a context's hash. Of a word's contexts, a million at most, two are confused once in 500 such words.
CONTEXT_BYTES = 6

#: Columns of packed numbers.
PACKED = ("words", "word_counts", "pairs_of_word", "contexts", "pair_counts", "lengths", "tokens")
#: Level that stands for an estimate of zero.
NEVER = -9999


def pack(numbers: np.ndarray, width: int = 4) -> bytes:
    """Whole numbers in so many bytes each. All first bytes come first, as the last ones are mostly zero."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes[:width].tobytes(), 1)


def unpack(packed: list[bytes], width: int = 4) -> list[np.ndarray]:
    planes = (np.frombuffer(zstandard.decompress(raw), dtype=np.uint8).reshape(width, -1) for raw in packed)
    return [np.pad(p, ((0, 8 - width), (0, 0))).T.copy().view("<u8").ravel() for p in planes]


def is_held_out(column: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % HELD_OUT_PARTS == HELD_OUT, F.lit(False))


def distinct_pairs(word: np.ndarray, context: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word and context of each different pair, in that order; each given pair's place among them, and summed counts."""
    order = np.lexsort((context, word))
    word, context = word[order], context[order]
    new = np.r_[True, (word[1:] != word[:-1]) | (context[1:] != context[:-1])] if len(word) else np.zeros(0, bool)
    place = np.empty(len(word), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return word[new], context[new], place, np.bincount(place, counts, int(new.sum())).astype(np.int64)


def count_part(texts_: list[bytes], counted: bool, buckets: int) -> tuple[list[dict], dict]:
    """Distinct words and pairs of a part for each bucket, and each token's pair in that order.

    Pairs are told apart by the hashes of the word, 64 bits, and of its context.
    """
    hashes, lengths = [], []
    for text in texts_:
        words = text.lower().split()
        hashes += map(xxh64_intdigest, words, repeat(1))
        hashes.append(END)
        lengths.append(len(words) + 1)
    tokens = np.array(hashes, dtype=np.uint64)
    before = np.r_[np.uint64(START), tokens[:-1] & np.uint64((1 << 8 * CONTEXT_BYTES) - 1)]
    before[np.cumsum(lengths)[:-1]] = START
    words, word = np.unique(tokens, return_inverse=True)
    owner, contexts, pair, pair_counts = distinct_pairs(word, before, np.ones(len(word), np.int64))
    pairs_of_word = np.bincount(owner, minlength=len(words))
    word_counts = np.bincount(word, minlength=len(words))
    if not counted:
        word_counts, pair_counts = np.zeros_like(word_counts), np.zeros_like(pair_counts)
    # Buckets are ranges of hashes, so the sorted words lie in bucket order.
    bucket = ((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    used, first = np.unique(bucket, return_index=True)
    ends, pair_ends = np.r_[first, len(words)], np.r_[0, np.cumsum(pairs_of_word)]
    asked = []
    for k, b in enumerate(used):
        w, p = slice(ends[k], ends[k + 1]), slice(pair_ends[ends[k]], pair_ends[ends[k + 1]])
        asked.append({
            "bucket": int(b), "words": pack(np.diff(words[w], prepend=np.uint64(0)), 8), "word_counts": pack(word_counts[w]),
            "pairs_of_word": pack(pairs_of_word[w]), "contexts": pack(contexts[p], CONTEXT_BYTES),
            "pair_counts": pack(pair_counts[p]),
        })
    kept = {
        "lengths": pack(np.array(lengths)), "tokens": pack(pair), "pairs_of_word": pack(pairs_of_word),
        "n_tokens": len(tokens),
    }
    return asked, kept


def total_counts(rows: list[dict]) -> tuple[list[dict], int]:
    """Corpus totals of one bucket's words and pairs, for each part that asked; and its words with a count."""
    column = lambda name, width=4: unpack([row[name] for row in rows], width)
    # Sorted words are sent as the steps between them.
    asked = [np.cumsum(steps) for steps in column("words", 8)]
    contexts = column("contexts", CONTEXT_BYTES)
    word_ends, pair_ends = (np.cumsum([len(part) for part in parts])[:-1] for parts in (asked, contexts))
    asked, contexts, word_counts, pairs_of_word, pair_counts = map(
        np.concatenate, (asked, contexts, column("word_counts"), column("pairs_of_word"), column("pair_counts"))
    )
    words, word = np.unique(asked, return_inverse=True)
    totals = np.bincount(word, word_counts, len(words))
    owner = np.repeat(word, pairs_of_word.astype(np.int64))
    _, _, pair, pair_totals = distinct_pairs(owner, contexts, pair_counts)
    word_parts = np.split(totals[word], word_ends)
    pair_parts = np.split(pair_totals[pair], pair_ends)
    answers = [{"word_counts": pack(w, 8), "pair_counts": pack(p, 8)} for w, p in zip(word_parts, pair_parts)]
    return answers, int((totals > 0).sum())


def token_counts(part: dict, contexts_at_start: int) -> tuple[np.ndarray, ...]:
    """Per token: its count, its context's count, the pair's count; and the first token of each document."""
    words, pairs = (unpack([part[name]], 8)[0].astype(np.float64) for name in ("word_counts", "pair_counts"))
    tokens = unpack([part["tokens"]])[0].astype(np.int64)
    own = np.repeat(words, unpack([part["pairs_of_word"]])[0].astype(np.int64))[tokens]
    lengths = unpack([part["lengths"]])[0].astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    context = np.r_[0.0, own[:-1]]
    context[starts] = contexts_at_start
    return own, context, pairs[tokens], starts


def frequency_bucket(count: np.ndarray) -> np.ndarray:
    return np.where(count > 0, np.floor(np.log2(np.maximum(count, 1))) + 1, 0).clip(max=FREQUENCY_BUCKETS - 1).astype(np.int64)


def learn_weights(cells: np.ndarray, uniform: float, steps: int = 100) -> np.ndarray:
    """Mixture weights (pair, word, uniform) per frequency bucket, by expectation-maximisation.

    ``cells`` has rows of bucket, pair estimate, word estimate and number of
    tokens. Buckets without tokens keep equal weights.
    """
    weights = np.full((FREQUENCY_BUCKETS, 3), 1 / 3)
    for bucket in np.unique(cells[:, 0]).astype(int) if len(cells) else []:
        own = cells[cells[:, 0] == bucket]
        estimates = np.c_[own[:, 1], own[:, 2], np.full(len(own), uniform)]
        for _ in range(steps):
            shares = estimates * weights[bucket]
            shares *= (own[:, 3] / shares.sum(axis=1))[:, None]
            # The floor keeps some weight, so that no text has probability zero.
            weights[bucket] = np.maximum(shares.sum(axis=0) / own[:, 3].sum(), (0, 0, 1e-6))
            weights[bucket] /= weights[bucket].sum()
    return weights


def score_documents(documents: DataFrame) -> DataFrame:
    """Score every whole text under a model of the documents that are not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Texts are lower-cased in ASCII and end with an end token;
    ``base_score`` is the log10 probability under add-one word counts and
    ``score`` that under the interpolated model. A NULL or empty text is its end
    token alone; an empty table gives no rows.
    """
    buckets = max(16, math.ceil(documents.count() / BUCKET_DOCUMENTS))
    rows = texts(documents).select("doc_id", "text", is_held_out().alias("held_out"))
    id_type = rows.schema["doc_id"].dataType
    arrow_id = to_arrow_type(id_type)
    columns = pa.schema([
        ("part", pa.int64()), ("held_out", pa.bool_()), ("bucket", pa.int64()),
        *((name, pa.binary()) for name in PACKED), ("n_documents", pa.int64()), ("n_tokens", pa.int64()),
        ("distinct_words", pa.int64()), ("doc_ids", pa.list_(arrow_id)),
    ])

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again numbers its parts in the same way.
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for at in range(0, batch.num_rows, PART_DOCUMENTS):
                whole = batch.slice(at, PART_DOCUMENTS)
                for held_out in (False, True):
                    part = whole.filter(pc.equal(whole.column(2), held_out))
                    if part.num_rows:
                        raw = part.column(1).cast(pa.binary()).to_pylist()
                        asked, kept = count_part(raw, not held_out, buckets)
                        own = {"part": next(numbers), "held_out": held_out}
                        # What a part keeps to itself travels with the rest, in buckets of its own.
                        kept |= {"bucket": buckets + own["part"], "n_documents": part.num_rows, "doc_ids": part.column(0).to_pylist()}
                        yield pa.RecordBatch.from_pylist([own | row for row in [*asked, kept]], columns)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_ = (row for batch in batches for row in batch.to_pylist())
        for bucket, group in groupby(rows_, key=itemgetter("bucket")):
            held = list(group)
            if bucket < buckets:
                answers, distinct = total_counts(held)
                names = ("part", "held_out", "bucket")
                held = [{name: row[name] for name in names} | found for row, found in zip(held, answers)]
                held[0]["distinct_words"] = distinct
            yield pa.RecordBatch.from_pylist(held, columns)

    def put_together(rows_: pa.Table) -> pa.Table:
        *answers, part = rows_.sort_by("bucket").to_pylist()
        for name in ("word_counts", "pair_counts"):
            part[name] = pack(np.concatenate(unpack([a[name] for a in answers], 8)), 8)
        part["distinct_words"] = sum(a["distinct_words"] or 0 for a in answers)
        return pa.Table.from_pylist([part], columns)

    schema = from_arrow_schema(columns)
    asked = rows.mapInArrow(prepare, schema).repartition("bucket").sortWithinPartitions("bucket", "part")
    parts = stored(asked.mapInArrow(answer, schema).groupBy("part").applyInArrow(put_together, schema), "counted-parts")
    known = parts.agg(
        F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.sum(F.when(~F.col("held_out"), F.col("n_documents"))), F.sum("distinct_words")
    ).first()
    train_tokens, train_documents, vocabulary = (n or 0 for n in known)
    uniform = 1 / (vocabulary + 1)

    def estimates(part: dict, deleted: int = 0):
        own, context, pair, starts = token_counts(part, train_documents)
        own, context, pair = own - deleted, context - deleted, pair - deleted
        return own, context, pair / np.maximum(context, 1), own / max(train_tokens - deleted, 1), starts

    def cells(part: dict) -> pa.RecordBatch:
        _, context, pair, word, _ = estimates(part, deleted=1)
        level = lambda p: np.where(p > 0, np.round(4 * np.log2(np.where(p > 0, p, 1))), NEVER)
        found, n = np.unique(np.c_[frequency_bucket(context), level(pair), level(word)], axis=0, return_counts=True)
        return pa.RecordBatch.from_arrays([*map(pa.array, found.T.astype(np.int64)), pa.array(n)], ["bucket", "pair", "word", "n"])

    def scores(part: dict) -> pa.RecordBatch:
        own, context, pair, word, starts = estimates(part)
        mix = weights[frequency_bucket(context)]
        score = np.log10(mix[:, 0] * pair + mix[:, 1] * word + mix[:, 2] * uniform)
        base = np.log10((own + 1) / (train_tokens + vocabulary + 1))
        n = len(starts)
        found = [
            [part["held_out"]] * n, np.diff(np.r_[starts, len(own)]), np.add.reduceat((own > 0).astype(np.int64), starts),
            np.full(n, train_tokens), np.add.reduceat(base, starts), np.add.reduceat(score, starts),
        ]
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.RecordBatch.from_arrays([pa.array(part["doc_ids"], arrow_id), *map(pa.array, found)], names)

    def each_part(frame: DataFrame, function: Callable[[dict], pa.RecordBatch], result: str) -> DataFrame:
        return frame.mapInArrow(lambda batches: (function(part) for batch in batches for k in range(batch.num_rows)
                                                 for part in batch.slice(k, 1).to_pylist()), result)

    levels = each_part(parts.where("NOT held_out"), cells, "bucket long, pair long, word long, n long")
    found = levels.groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()
    value = lambda level: 0.0 if level == NEVER else 2 ** (level / 4)
    weights = learn_weights(np.array([(b, value(p), value(w), n) for b, p, w, n in found]).reshape(-1, 4), uniform)
    return each_part(
        parts, scores,
        f"doc_id {id_type.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(read_table(spark, data_dir, "documents"))
