"""Learned quality rules: a decision list over text statistics, in DataFrame expressions only.

Sequential covering learns the list from labelled documents. Each rule is a conjunction of thresholds that
rejects a document. It grows by the threshold with the highest gain on two thirds of the examples, is pruned
on the last third, and the examples it rejects are set aside before the next rule grows. Every step reads
one small table of counts per statistic, threshold and label. The result is a chain of ``CASE WHEN``
branches that runs inside the scan of the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeloom.workspace import cut_lineage

SEPARATORS = r"[\x20\x09-\x0D]+"
NOT_SEPARATOR = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
PHRASE = 5
FEATURES = ("n_words", "chars_per_word", "symbols_per_word", "dup_line_share", "repeat_share", "distinct_share")


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` evaluated once per row, also where ``then`` uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _repeated_words(words: Column) -> Column:
    """Number of words inside five-word sequences that occur twice or more in the text."""
    n = F.size(words)

    def of_phrases(phrases: Column) -> Column:
        return F.when(F.size(F.array_distinct(phrases)) == F.size(phrases), F.lit(0)).otherwise(
            _let(F.sort_array(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), of_sorted)
        )

    def of_sorted(pairs: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.get(pairs, i)["h"] == F.get(pairs, j)["h"]

        twice = F.filter(pairs, lambda _, i: F.coalesce(same(i, i + 1), F.lit(False)) | F.coalesce(same(i, i - 1), F.lit(False)))
        return _let(F.sort_array(F.transform(twice, lambda p: p["i"])), covered)

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(PHRASE), F.coalesce(F.get(starts, i + 1) - s, F.lit(PHRASE))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def phrases_of(hashes: Column) -> Column:
        at = F.sequence(F.lit(0), n - PHRASE)
        return F.transform(at, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(PHRASE)]))

    return F.when(n <= PHRASE, F.lit(0)).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(phrases_of(hashes), of_phrases))
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of ``text`` that the rules read; a null text counts as empty.

    ``word_chars`` counts characters in words, ``n_symbols`` those in ``SYMBOLS``, ``n_dup_lines`` the lines
    that hold a word and equal an earlier line, ``n_repeat_words`` the words inside repeated five-word
    sequences. The ``FEATURES`` are ratios of these, 0 for a text without words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SEPARATOR))
    words = F.array_remove(F.split(text, SEPARATORS), "")
    counted = docs.select("doc_id", F.explode(F.array(F.struct(words.alias("words"), text.alias("text"), lines.alias("lines")))).alias("t")).select(
        "doc_id",
        F.size("t.words").cast("long").alias("n_words"),
        F.char_length(F.concat_ws("", "t.words")).cast("long").alias("word_chars"),
        F.regexp_count("t.text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("t.lines") - F.size(F.array_distinct("t.lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("t.words")).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("t.words")).alias("_distinct"),
        F.size("t.lines").alias("_lines"),
    )

    def ratio(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0))

    return counted.withColumns({
        "chars_per_word": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "_lines"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "distinct_share": ratio("_distinct", "n_words"),
    }).drop("_distinct", "_lines")


@dataclass(frozen=True)
class Threshold:
    """``feature >= value`` if ``above``, else ``feature < value``."""

    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        return F.col(self.feature) >= self.value if self.above else F.col(self.feature) < self.value


Rule = tuple[Threshold, ...]


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for t in rule:
        out = out & t.column()
    return out


def _best_threshold(examples: DataFrame, cuts: dict[str, list[float]]) -> Threshold | None:
    """The threshold with the highest FOIL gain; None if none raises the share of bad examples."""

    def reached(feature: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts[feature])), lambda cut: cut <= F.col(feature)))

    bins = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), reached(f).alias("bin")) for f in cuts if cuts[f]])
    ).alias("b")
    counts: dict[str, dict[int, tuple[int, int]]] = {}
    for r in examples.select("bad", bins).groupBy("b.feature", "b.bin").agg(
        F.sum(F.col("bad").cast("int")).alias("p"), F.sum((~F.col("bad")).cast("int")).alias("n")
    ).collect():
        counts.setdefault(r["feature"], {})[r["bin"]] = (r["p"], r["n"])
    if not counts:
        return None
    some = next(iter(counts.values())).values()
    bad, good = sum(p for p, _ in some), sum(n for _, n in some)
    if not bad:
        return None
    best, gain = None, 1e-9
    for feature, by_bin in sorted(counts.items()):
        for k, value in enumerate(cuts[feature], start=1):
            above = [sum(c[i] for b, c in by_bin.items() if b >= k) for i in (0, 1)]
            for is_above, (p, n) in ((True, above), (False, (bad - above[0], good - above[1]))):
                if p and p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) > gain:
                    gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))
                    best = Threshold(feature, is_above, value)
    return best


def learn_rules(
    examples: DataFrame, max_rules: int = 8, max_thresholds: int = 3, min_precision: float = 0.9, min_covered: int = 3, n_cuts: int = 32
) -> list[Rule]:
    """Rules that reject bad documents, in order, from ``doc_id, bad`` and the ``FEATURES``.

    A rule is kept if at least ``min_precision`` of the pruning examples it covers are bad (of the growing
    ones where it covers no pruning example), and it covers ``min_covered`` growing examples. The list ends
    with the first rule that fails. Without bad examples there are no rules, so every document is kept.
    """
    split = F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0
    left = cut_lineage(examples.filter("bad is not null").select("doc_id", "bad", *FEATURES, split.alias("prune")))
    at = F.array(*[F.lit((i + 0.5) / n_cuts) for i in range(n_cuts)])
    # Cuts follow the bad examples, which are few, as well as all of them.
    row = left.agg(
        *[F.percentile(f, at).alias(f) for f in FEATURES], *[F.percentile(F.when(F.col("bad"), F.col(f)), at).alias(f"bad_{f}") for f in FEATURES]
    ).first()
    cuts = {f: sorted({float(v) for v in [*(row[f] or []), *(row[f"bad_{f}"] or [])]}) for f in FEATURES}
    rules: list[Rule] = []
    if not any(cuts.values()):
        return rules  # no examples

    def coverage(candidates: list[Rule]) -> list[tuple[int, int, int, int]]:
        """For each rule the bad and good pruning examples, then growing examples, that it covers."""
        sums = [
            F.coalesce(F.sum((_holds(rule) & (F.col("prune") == prune) & (F.col("bad") == bad)).cast("int")), F.lit(0))
            for rule in candidates for prune in (True, False) for bad in (True, False)
        ]
        row = left.agg(*[s.alias(str(i)) for i, s in enumerate(sums)]).first()
        return [tuple(row[i : i + 4]) for i in range(0, len(row), 4)]

    while len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_thresholds and (t := _best_threshold(left.filter(~F.col("prune") & _holds(rule)), cuts)):
            rule = (*rule, t)
        if not rule:
            break
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        scored = coverage(shorter)
        worth = [(p - n) / (p + n) if p + n else -1.0 for p, n, _, _ in scored]
        k = max(range(len(shorter)), key=lambda i: (worth[i], i if worth[i] < 0 else -i))
        p, n, grown_p, grown_n = scored[k]
        precision = p / (p + n) if p + n else grown_p / max(1, grown_p + grown_n)
        if precision < min_precision or grown_p + grown_n < min_covered:
            break
        rules.append(shorter[k])
        left = left.filter(~_holds(shorter[k]))
    return rules


def failed_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a document, from 1; null for documents that pass all."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, start=1))):
        out = F.when(_holds(rule), F.lit(i)).otherwise(out)
    return out


def rules_from_labels(docs: DataFrame, labels: DataFrame, max_examples: int = 6000) -> list[Rule]:
    """Rules learned from ``labels`` (``doc_id, quality``), of which 0 is bad and null is ignored.

    At most ``max_examples`` labelled documents are read, those with the smallest seeded hash of their id.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.max("quality") == 0).alias("bad"))
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(max_examples))
    labelled = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text")
    return learn_rules(text_statistics(labelled).join(sample, "doc_id"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every document, and ``failed_rule`` by rules learned from ``labels``.

    One row comes back per row of ``docs``; rows that share a doc_id are judged by their own text. Without
    usable labels no rule exists and nothing is rejected.
    """
    return text_statistics(docs).withColumn("failed_rule", failed_rule(rules_from_labels(docs, labels)))


def drop_failed(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with the same columns."""
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")  # the whole row rides along as the key
    return text_statistics(rows).filter(failed_rule(rules_from_labels(docs, labels)).isNull()).select("doc_id.*")
