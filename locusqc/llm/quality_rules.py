"""Learn a list of readable rules that tell poor texts by their statistics, and apply it.

Sequential covering: a rule is a conjunction of thresholds on text statistics. It grows by
the condition that gains most on two thirds of the labelled documents, is cut back to what
holds on the other third, and is kept if it's precise there. The documents it covers are set
aside and the next rule is learned. The list becomes one conditional expression that Spark
evaluates in order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusqc.functions.once import with_columns_once
from locusqc.llm.tables import stored

#: Words are parted by these characters.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
#: Statistics that rules may use.
FEATURES = {
    "n_words": F.col,
    "word_length": lambda _: F.try_divide("word_chars", "n_words"),
    "symbols_per_word": lambda _: F.try_divide("n_symbols", "n_words"),
    "loud_share": lambda _: F.try_divide("n_loud", "word_chars"),
    "repeated_lines": lambda _: F.try_divide("n_dup_lines", "n_words"),
    "repeated_share": lambda _: F.try_divide("n_repeat_words", "n_words"),
}
#: A rule must be right this often on documents it wasn't grown on, and cover so many there.
PRECISION, SUPPORT = 0.97, 5
MOST_RULES, MOST_CONDITIONS = 12, 3
WINDOW = 8


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.feature)
        return F.coalesce(value > self.threshold if self.above else value <= self.threshold, F.lit(False))

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, word_chars, n_symbols, n_loud, n_dup_lines, n_repeat_words.

    n_symbols counts the characters #*$%&|<> and n_loud A-Z and !. n_dup_lines are lines with a
    word that equal an earlier line. n_repeat_words are words in stretches of eight words that
    occur twice or more in the text. A null text has no words. Every row of ``docs`` gives a row.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    # A lambda evaluates outer expressions once per element, so each array is made before it's used.
    out = with_columns_once(docs.select("doc_id", "text"), {
        "words": words,
        "lines": lines,
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_loud": F.regexp_count(text, F.lit("[A-Z!]")).cast("long"),
    })
    out = with_columns_once(out, {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "codes": F.transform("words", lambda w: F.xxhash64(w)),
    }).drop("text", "words", "lines")
    none = F.array().cast("array<bigint>")
    stretches = F.transform(F.sequence(F.lit(1), F.size("codes") - WINDOW + 1), lambda i: F.xxhash64(F.slice("codes", i, WINDOW)))
    out = with_columns_once(out, {"stretches": F.when(F.size("codes") >= WINDOW, stretches).otherwise(none)}).drop("codes")
    # Only texts that repeat a stretch need its places.
    repeated = F.size(F.array_distinct("stretches")) < F.size("stretches")
    ordered = F.sort_array(F.transform("stretches", lambda s, i: F.struct(s.alias("s"), i.alias("i"))))
    out = with_columns_once(out, {"ordered": F.when(repeated, ordered)}).drop("stretches")
    places = F.filter("ordered", lambda x, k: (
        (F.get("ordered", k - 1)["s"] == x["s"]) | (F.get("ordered", k + 1)["s"] == x["s"])
    ) )
    out = with_columns_once(out, {"places": F.sort_array(F.transform(places, lambda x: x["i"]))}).drop("ordered")
    covered = F.aggregate(
        "places",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda done, i: F.struct(i.alias("last"), (done["n"] + F.least(F.lit(WINDOW), i - done["last"])).alias("n")),
        lambda done: done["n"],
    )
    return out.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_loud", "n_dup_lines",
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"),
    )


def with_features(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns({name: make(name).cast("double") for name, make in FEATURES.items() if name != "n_words"})


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that tell poor documents, in order; ``labelled`` has doc_id, the features and poor (boolean).

    Counts cover all rows. Rows without a label are ignored. Without poor rows, or without any
    rule that is precise enough, the list is empty.
    """
    steps = [i / 16 for i in range(1, 16)]
    labelled = labelled.where("poor is not null")
    cuts = labelled.groupBy("poor").agg(*[F.percentile_approx(f, steps).alias(f) for f in FEATURES]).collect()
    # Thresholds lie midway between values, so that a rule keeps its distance from both kinds.
    values = {f: sorted({float(x) for row in cuts for x in row[f] or ()}) for f in FEATURES}
    thresholds = {f: [(a + b) / 2 for a, b in zip(v, v[1:], strict=False)] for f, v in values.items()}
    # For each feature, the number of thresholds that a document is above.
    places = [
        F.struct(F.lit(f).alias("feature"), sum((F.when(F.col(f) > t, 1).otherwise(0) for t in cuts), F.lit(0)).alias("place"))
        for f, cuts in thresholds.items() if cuts
    ]
    if not places:
        return []
    rows = stored(
        labelled.select(
            "poor", *FEATURES, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow"), F.array(*places).alias("places")
        ),
        "labelled-statistics",
    )
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        left = rows.where(~_any(rules))
        rule = _pruned(_grown(left.where("grow"), thresholds), left.where("not grow"))
        if not rule:
            break
        rules.append(rule)
    return rules


def _any(rules: list[Rule]) -> Column:
    return reduce(Column.__or__, [_all(rule) for rule in rules], F.lit(False))


def _all(rule: Rule) -> Column:
    return reduce(Column.__and__, [condition.holds() for condition in rule], F.lit(True))


def _grown(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS:
        # One count for each feature and stretch between thresholds; sums over stretches judge every condition.
        counts = rows.where(_all(rule)).select("poor", F.inline("places")).groupBy("feature", "place", "poor").count().collect()
        best, gain = None, 0.0
        for feature, cuts in thresholds.items():
            poor, good = ([0] * (len(cuts) + 1) for _ in range(2))
            for row in counts:
                if row.feature == feature:
                    (poor if row.poor else good)[row.place] += row["count"]
            all_poor, all_good = sum(poor), sum(good)
            if not all_poor or not all_good:
                continue
            before = math.log2(all_poor / (all_poor + all_good))
            for cut, p, n in zip(cuts, accumulate(poor), accumulate(good), strict=False):
                for above, hit, miss in ((False, p, n), (True, all_poor - p, all_good - n)):
                    if hit and (g := hit * (math.log2(hit / (hit + miss)) - before)) > gain:
                        best, gain = Condition(feature, above, cut), g
        if best is None:
            return rule
        rule += (best,)
    return rule


def _pruned(rule: Rule, rows: DataFrame) -> Rule:
    """The beginning of the rule that does best on other rows; empty if none is precise enough."""
    if not rule:
        return ()
    starts = [rule[: i + 1] for i in range(len(rule))]
    counts = rows.agg(*[F.count_if(_all(s) & (F.col("poor") == poor)) for s in starts for poor in (True, False)]).first()
    fit = [
        (hit - miss, -len(s), s)
        for s, hit, miss in zip(starts, counts[::2], counts[1::2], strict=True)
        if hit >= SUPPORT and hit >= PRECISION * (hit + miss)
    ]
    return max(fit, key=lambda x: x[:2])[2] if fit else ()


def matched_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that holds, null if none does: one conditional expression in the rules' order."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(_all(rule), F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its statistics, base_failed, kept and the rule that told it as poor.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 is poor); other columns are
    ignored. Texts with fewer than 20 words, or with over 30 % repeated words, fail without a
    rule. Rows with a null label, or labelled documents that aren't there, teach nothing.
    """
    statistics = stored(text_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = with_features(statistics).withColumn("base_failed", failed)
    marks = labels.select("doc_id", (F.col("quality") == 0).alias("poor")).where("poor is not null").dropDuplicates(["doc_id"])
    rules = learn_rules(rows.where("not base_failed").join(marks, "doc_id"))
    return rows.withColumn("rule", matched_rule(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.isnull("rule")).alias("kept"), "rule",
    )
