"""Keep or reject documents by a learned decision list over text statistics.

Sequential covering: a rule grows by adding the threshold that best separates the labelled bad
documents from the good, until it covers hardly any good ones, and is then pruned on
documents it was not grown on. Documents that it covers are set aside and the next rule is
grown on the rest. The list becomes one Spark conditional expression. Statistics and rules use
DataFrame functions only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.tables import store

SPACE = " \\t-\\r"
WINDOW = 5
FEATURES = ("n_words", "word_length", "symbol_share", "copied_lines", "repeat_share", "distinct_share", "capital_share", "mark_share")


@dataclass(frozen=True)
class Condition:
    """``feature`` at or above ``threshold``, or below it."""

    feature: str
    threshold: float
    above: bool

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: those that no rule of the list covers."""
    if not rules:
        return F.lit(True)
    out = F.when(covers(rules[0]), False)
    for rule in rules[1:]:
        out = out.when(covers(rule), False)
    return out.otherwise(True)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over the whole ``text`` and the shares that rules test; text columns stay.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in
    five-word windows that occur twice or more). A NULL text has no words. The names added
    replace columns of the same name.
    """
    text = F.coalesce("text", F.lit(""))
    marked = text.rlike(f"[^{SPACE}]")
    words = F.when(marked, F.split(F.regexp_replace(text, f"^[{SPACE}]+|[{SPACE}]+$", ""), f"[{SPACE}]+")).otherwise(F.array().cast("array<string>"))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]")), lambda x: F.xxhash64(x))
    first = docs.withColumns({"_words": words, "_lines": lines})
    second = first.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_n_lines": F.size("_lines"),
            "_capitals": F.regexp_count(text, F.lit("\\p{Lu}")),
            "_marks": F.regexp_count(text, F.lit("[^\\p{L}\\p{N}\\s.,]")),
            "_words": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    ).drop("_lines")
    windows = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - WINDOW + 1, F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, WINDOW))),
    )
    third = second.withColumns({"_windows": windows, "_distinct": F.size(F.array_distinct("_words"))}).drop("_words")
    # Windows sorted by hash bring equal ones side by side; most texts have none and skip the sort.
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    pairs = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    fourth = third.withColumn("_sorted", F.when(repeated, F.sort_array(pairs))).drop("_windows")

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("_sorted", i)["h"] == x["h"], F.lit(False))

    places = F.sort_array(F.transform(F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))
    fifth = fourth.withColumn("_places", places).drop("_sorted")
    covered = F.aggregate(
        F.transform("_places", lambda p, i: F.least(F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return (
        fifth.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
        .withColumns(
            {
                "word_length": F.col("word_chars") / n,
                "symbol_share": F.col("n_symbols") / chars,
                "copied_lines": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
                "repeat_share": F.col("n_repeat_words") / n,
                "distinct_share": F.col("_distinct") / n,
                "capital_share": F.col("_capitals") / chars,
                "mark_share": F.col("_marks") / chars,
            }
        )
        .drop("_places", "_n_lines", "_capitals", "_marks", "_distinct")
    )


def bin_of(feature: str, cuts: list[float]) -> Column:
    """How many of the ``cuts`` the feature reaches."""
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(feature)))


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 16_000,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.95,
    steps: int = 32,
) -> list[Rule]:
    """Learn which statistics mark documents labelled ``quality`` 0.

    At most ``max_labelled`` labelled documents, chosen by a hash of their id, are used to fit.
    Thresholds are their quantiles. Rows of ``labels`` without an id or a label, and repeated
    ids, count once or not at all. Without bad documents the list is empty.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # The limit bounds the broadcast side.
    sample = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    rows = store(sample.select((F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(3)) < 2).alias("grow"), *FEATURES), "labelled").coalesce(2)
    ranks = [i / steps for i in range(1, steps)]
    found = rows.agg(*(F.percentile_approx(f, ranks).alias(f) for f in FEATURES), *(F.percentile_approx(F.when(F.col("bad"), F.col(f)), ranks).alias(f"bad_{f}") for f in FEATURES)).first()
    cuts = {f: sorted({*(found[f] or []), *(found[f"bad_{f}"] or [])}) for f in FEATURES}
    rows = store(rows.withColumn("bins", F.array(*(bin_of(f, cuts[f]) for f in FEATURES))), "binned")

    def counted(rule: Rule, rest: DataFrame) -> dict[str, list[tuple[int, int]]]:
        """For each feature, the bad and good documents under ``rule`` in each bin."""
        cells = rest.where(covers(rule)).select("bad", F.posexplode("bins").alias("feature", "bin"))
        table = {f: [(0, 0)] * (len(cuts[f]) + 1) for f in FEATURES}
        for r in cells.groupBy("feature", "bin").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect():
            table[FEATURES[r["feature"]]][r["bin"]] = (r["bad"], r["good"])
        return table

    def grown(rest: DataFrame) -> Rule:
        rule: Rule = ()
        while len(rule) < max_conditions:
            table = counted(rule, rest)
            bad, good = (sum(c[k] for c in table[FEATURES[0]]) for k in (0, 1))
            if not bad or not good:
                break
            best, gain = None, 0.0
            for f in FEATURES:
                below = [0, 0]
                for cut, (b, g) in zip(cuts[f], table[f], strict=False):
                    below = [below[0] + b, below[1] + g]
                    for above, (p, n) in ((False, below), (True, (bad - below[0], good - below[1]))):
                        # Information gained about bad documents, times those still covered.
                        if p and (value := p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))) > gain:
                            best, gain = Condition(f, float(cut), above), value
            if best is None:
                break
            rule += (best,)
        return rule

    rules: list[Rule] = []
    while len(rules) < max_rules:
        rest = rows.where(verdict(rules))
        rule = grown(rest.where("grow"))
        if not rule:
            break
        heads = [rule[:k] for k in range(1, len(rule) + 1)]
        held = rest.where("not grow").agg(*(F.count_if(covers(h) & (F.col("bad") == is_bad)) for h in heads for is_bad in (True, False))).first()
        worth = [((held[2 * k] - held[2 * k + 1]) / max(1, held[2 * k] + held[2 * k + 1]), held[2 * k], -k) for k in range(len(heads))]
        value, bad, k = max(worth)
        if bad < 3 or (value + 1) / 2 < min_precision:
            break
        rules.append(heads[-k])
    return rules


def judge(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """``docs`` with their statistics, ``base_failed`` and ``kept``.

    ``base_failed``: under ten words, or over a fifth of the words in repeated windows.
    ``kept``: not failed, and kept by rules learned from ``labels``. Repeated rows get the same
    verdict; an empty table gives no rows. ``options`` are those of ``learn_rules``.
    """
    rules = learn_rules(docs, labels, **options)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return text_statistics(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def keep_good(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their own columns."""
    # Catalyst moves a filter below the columns it tests and repeats their definitions in it, which
    # here nest several times over. It does not move one past a row id.
    whole = docs.select("doc_id", "text", F.struct("*").alias("_whole"))
    judged = judge(whole, labels, **options).withColumn("_row", F.monotonically_increasing_id())
    return judged.where(F.col("kept") & (F.col("_row") >= 0)).select("_whole.*")
