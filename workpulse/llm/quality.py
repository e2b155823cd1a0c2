"""Quality rules for documents: text statistics and a learned decision list.

All statistics are Spark SQL expressions over the whole text. A short list of
threshold rules is learned from labelled documents by sequential covering and
applied as one ordered conditional expression, so a reader can see which rule
rejected a document and why.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm.shared import read_table, texts

#: Largest number of labelled documents the rules are learned from.
TRAINING_ROWS = 20_000

#: What rules may test; each is a ratio, so one threshold serves texts of any length.
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "duplicate_lines_per_line": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "mean_word_length": "word_chars / n_words",
    "shouted_per_word": "n_shouted / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.feature] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def text_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts per document over its whole text; a NULL text has no words.

    ``n_repeat_words`` counts the words inside any three-word window that
    occurs at least twice in the text, first occurrence included. Windows are
    compared by 64-bit hash: sorting (hash, position) pairs brings equal
    windows together, which stays near linear for very long texts.
    """
    words = "array_remove(split(text, '[\\\\x20\\\\x09-\\\\x0D]+'), '')"
    split = texts(documents, id_column, text_column).select(
        "doc_id",
        F.expr(words).alias("words"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_shouted"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).alias("n_exclamations"),
        F.expr(r"filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
    )
    windows = split.select(
        "doc_id", "n_symbols", "n_shouted", "n_exclamations",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "transform(slice(words, 1, greatest(size(words) - 2, 0)),"
            " (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))"
        ).alias("windows"),
    )
    repeated = windows.withColumn(
        "sorted_windows",
        F.expr(
            "if(size(array_distinct(windows)) = size(windows), null,"
            " sort_array(transform(windows, (h, i) -> struct(h as h, i as i))))"
        ),
    ).withColumn(
        "starts",
        F.expr(
            "sort_array(transform(filter(sorted_windows, (x, j) ->"
            " x.h = get(sorted_windows, j - 1).h or x.h = get(sorted_windows, j + 1).h), x -> x.i))"
        ),
    )
    covered = "aggregate(transform(starts, (s, j) -> least(3, coalesce(get(starts, j + 1) - s, 3))), 0L, (a, b) -> a + b)"
    return repeated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(F.expr(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        "n_lines", "n_shouted", "n_exclamations",
    )


def with_features(statistics: DataFrame) -> DataFrame:
    """Add the ratios that rules test; a text without words has zeros."""
    return statistics.withColumns(
        {name: F.when(F.col("n_words") > 0, F.expr(value)).otherwise(0.0).cast("double") for name, value in FEATURES.items()}
    )


def fails_base(statistics_words: str = "n_words", repeated: str = "n_repeat_words") -> Column:
    """Under 50 words, or over half of the words in repeated windows."""
    return (F.col(statistics_words) < 50) | (100 * F.col(repeated) > 50 * F.col(statistics_words))


def learn_rules(
    rows: list[tuple[dict[str, float], bool]], min_precision: float = 0.95, min_covered: int = 5, max_rules: int = 12
) -> list[list[Condition]]:
    """Rules that reject low-quality documents, learned by sequential covering.

    ``rows`` pairs each document's features with whether it is to be rejected.
    Two thirds of the rows grow a rule condition by condition, by information
    gain; the last third prunes conditions that do not help there. A rule is
    kept only at ``min_precision`` on both parts, then its rows are removed and
    the next rule is grown on what is left. Without bad examples there are no rules.
    """
    grow = [r for i, r in enumerate(rows) if i % 3 != 2]
    prune = [r for i, r in enumerate(rows) if i % 3 == 2]
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        rule = _grown(grow)
        rule = _pruned(rule, prune)
        bad, good = _covered(rule, grow)
        bad_held, good_held = _covered(rule, prune)
        precise = bad >= min_precision * (bad + good) and bad_held >= min_precision * (bad_held + good_held)
        if not rule or bad < min_covered or not precise:
            return rules
        rules.append(rule)
        grow = [r for r in grow if not _matches(rule, r[0])]
        prune = [r for r in prune if not _matches(rule, r[0])]
    return rules


def _matches(rule: list[Condition], row: dict[str, float]) -> bool:
    return all(c.holds(row) for c in rule)


def _covered(rule: list[Condition], rows: list[tuple[dict[str, float], bool]]) -> tuple[int, int]:
    hit = [bad for row, bad in rows if _matches(rule, row)]
    return sum(hit), len(hit) - sum(hit)


def _grown(rows: list[tuple[dict[str, float], bool]]) -> list[Condition]:
    """Add the condition with the highest information gain until no good document is covered."""
    rule: list[Condition] = []
    while len(rule) < 4:
        bad = sum(b for _, b in rows)
        if not bad or bad == len(rows):
            break
        before, best, choice = log2(bad / len(rows)), 1e-9, None
        for feature in FEATURES:
            ordered = sorted((row[feature], b) for row, b in rows)
            bad_below, step = 0, max(1, len(ordered) // 256)
            for i in range(1, len(ordered)):
                bad_below += ordered[i - 1][1]
                low, high = ordered[i - 1][0], ordered[i][0]
                if low == high or (i % step and ordered[i - 1][1] == ordered[i][1]):
                    continue
                for above, hits, total in ((False, bad_below, i), (True, bad - bad_below, len(ordered) - i)):
                    gain = hits * (log2(hits / total) - before) if hits else 0.0
                    if gain > best:
                        best, choice = gain, Condition(feature, above, (low + high) / 2)
        if choice is None:
            break
        rule.append(choice)
        rows = [r for r in rows if choice.holds(r[0])]
    return rule


def _pruned(rule: list[Condition], rows: list[tuple[dict[str, float], bool]]) -> list[Condition]:
    """The shortest leading part of a rule that is worth most on rows it was not grown on."""

    def worth(part: list[Condition]) -> float:
        bad, good = _covered(part, rows)
        return (bad - good) / (bad + good) if bad + good else -1.0

    parts = [rule[:n] for n in range(1, len(rule) + 1)]
    return max(parts, key=lambda part: (worth(part), -len(part)), default=[])


def rule_number(rules: list[list[Condition]]) -> Column:
    """Number from 1 of the first rule that matches, else NULL."""
    first = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        matches = F.lit(True)
        for condition in rule:
            matches = matches & condition.column()
        first = F.when(matches, number).otherwise(first)
    return first


def training_rows(documents: DataFrame, labels: DataFrame) -> list[tuple[dict[str, float], bool]]:
    """Features of at most ``TRAINING_ROWS`` labelled documents, chosen by a hash of the id."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max(F.col("quality")).alias("quality"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(TRAINING_ROWS)
    )
    # At most TRAINING_ROWS pairs of numbers, so this side is always small.
    sample = texts(documents).join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    judged = with_features(text_statistics(sample)).withColumn("base_failed", fails_base())
    rows = judged.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    found = rows.select("doc_id", *FEATURES, "base_failed", "quality").collect()
    found.sort(key=lambda r: zlib.crc32(str(r["doc_id"]).encode()))
    # Filtered here: a filter in the plan would be pushed below the statistics and compute them again.
    return [({name: r[name] for name in FEATURES}, r["quality"] == 0) for r in found if not r["base_failed"]]


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document by the fixed limits and then by the learned rules.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, rule_no``; ``rule_no`` names the learned
    rule that rejected the document. With no usable label only the fixed limits
    apply. Repeated rows are judged alike; an empty table gives no rows.
    """
    return judge_by_rules(documents, learn_rules(training_rows(documents, labels)))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The whole rows that ``judge_documents`` keeps. Each is judged where it is read, without a join."""
    rules = learn_rules(training_rows(documents, labels))
    judged = judge_by_rules(documents.select(F.struct("*").alias("doc_id"), "text"), rules)
    # Packed, so that the filter stays behind the verdict and does not compute it again.
    packed = judged.select(F.explode(F.array(F.struct("doc_id", "kept"))).alias("judged"))
    return packed.where("judged.kept").select("judged.doc_id.*")


def judge_by_rules(documents: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Statistics and verdict of every document, as in ``judge_documents``, by the given rules."""
    judged = with_features(text_statistics(documents)).withColumns(
        {"base_failed": fails_base(), "rule_no": rule_number(rules)}
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rule_no").isNull()).alias("kept"),
        F.when(~F.col("base_failed"), F.col("rule_no")).alias("rule_no"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from the label table."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
