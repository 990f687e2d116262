"""Quality rules whose cutoffs are chosen from labelled documents with a bound on what good text they reject.

Each rule compares one measure of a text with a cutoff. For each stratum and rule the cutoffs are
tried from the most lenient on. A cutoff is admitted if, were the rule to reject more than
``most_rejected / rules`` of the stratum's good documents, so few rejections among the labelled ones
would have a chance of at most ``error / (strata * rules)``: an exact binomial tail. The first cutoff
that fails ends the trial, so the chance that any admitted cutoff breaks its limit is at most
``error``. Of the admitted cutoffs the one that best tells bad documents from good ones is taken.

Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.common import text_or_empty
from fleetgauge.session import written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Measures, each a share of the text, and the cutoffs above which a text may be rejected.
RULES: dict[str, list[float]] = {
    "symbols": [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03],
    "exclamations": [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03],
    "repeated_lines": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeated_words": [0.29, 0.27, 0.25, 0.22, 0.2, 0.17, 0.15, 0.12, 0.1],
}
PREFIX = "_share_"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of eight words that the text holds at least twice."""
    def over_hashes(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                              lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return let(windows, count)

    def count(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        def starts(pairs: Column) -> Column:
            same = lambda x, j: x["w"].eqNullSafe(F.get(pairs, j)["w"])
            return F.array_sort(F.transform(F.filter(pairs, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))
        def covered(at: Column) -> Column:
            return F.aggregate(F.transform(at, lambda a, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - a, F.lit(WINDOW)))),
                               F.lit(0), lambda total, n: total + n)
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0)
                .otherwise(let(let(ordered, starts), covered)))

    return F.when(F.size(words) < WINDOW, 0).otherwise(let(F.transform(words, lambda word: F.xxhash64(word)), over_hashes))


def with_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of ``COUNTS`` and the shares that the rules of ``RULES`` compare. A null text has no words."""
    whole = text_or_empty(text)
    words = F.filter(F.split(F.translate(whole, SPACES, " " * len(SPACES)), " "), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: without(line, SPACES) != "")
    out = documents.withColumns({
        "_words": let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"))),
        "_lines": let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"))),
        "word_chars": F.length(without(whole, SPACES)).cast("long"),
        "n_symbols": (F.length(whole) - F.length(without(whole, SYMBOLS))).cast("long"),
        "_exclaims": F.length(whole) - F.length(without(whole, "!"))})
    share = lambda part, of: F.coalesce(F.try_divide(part, of), F.lit(0.0))
    return out.withColumns({
        "n_words": F.col("_words.n").cast("long"), "n_repeat_words": F.col("_words.repeated").cast("long"),
        "n_dup_lines": F.col("_lines.repeated").cast("long"),
        PREFIX + "symbols": share(F.col("n_symbols"), F.col("word_chars")),
        PREFIX + "exclamations": share(F.col("_exclaims"), F.col("word_chars")),
        PREFIX + "repeated_lines": share(F.col("_lines.repeated"), F.col("_lines.n")),
        PREFIX + "repeated_words": share(F.col("_words.repeated"), F.col("_words.n")),
    }).drop("_words", "_lines", "_exclaims")


def chance_of_at_most(hits: Column, trials: Column, rate: float) -> Column:
    """The chance that at most ``hits`` of ``trials`` independent cases occur at ``rate`` each, exactly."""
    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((trials - i + 1) * (rate / (1 - rate)) / i)
        high = F.greatest(state["total"], term)
        total = high + F.log(F.exp(state["total"] - high) + F.exp(term - high))
        return F.struct(term.alias("term"), total.alias("total"))

    none = trials * F.log(F.lit(1 - rate))
    steps = F.when(hits > 0, F.sequence(F.lit(1), hits.cast("int"))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.struct(none.alias("term"), none.alias("total")), add, lambda s: F.exp(s["total"]))


def choose_cutoffs(labelled: DataFrame, stratum: str, good: str, most_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs from measured documents with a 0/1 column ``good``: at most one row for each stratum and rule.

    Returns ``stratum``, ``rule`` and ``cutoff``. A rule without an admitted cutoff that rejects any
    bad document has no row and rejects nothing. Rows without a label take no part.
    """
    rate = most_rejected / len(RULES)
    steps = [(rule, k, cut) for rule, cuts in RULES.items() for k, cut in enumerate(cuts)]
    above = lambda rule, cut, label: F.count_if((F.col(PREFIX + rule) > cut) & (F.col(good) == label))
    counted = labelled.filter(F.col(good).isin(0, 1)).groupBy(F.col(stratum).alias("stratum")).agg(
        F.count_if(F.col(good) == 1).alias("n_good"), F.count_if(F.col(good) == 0).alias("n_bad"),
        F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(k).alias("step"), F.lit(cut).alias("cutoff"),
                           above(rule, cut, 1).alias("good"), above(rule, cut, 0).alias("bad"))
                  for rule, k, cut in steps]).alias("trials"))
    strata = counted.agg(F.count(F.lit(1)).alias("strata"))
    tested = (counted.select("stratum", "n_good", "n_bad", F.inline("trials")).join(F.broadcast(strata))
              .withColumn("chance", F.when(F.col("good") > rate * F.col("n_good"), 1.0)
                          .otherwise(chance_of_at_most(F.col("good"), F.col("n_good"), rate)))
              .withColumn("passes", F.col("chance") <= error / len(RULES) / F.col("strata")))
    until_here = Window.partitionBy("stratum", "rule").orderBy("step")
    admitted = tested.withColumn("admitted", F.min("passes").over(until_here)).filter("admitted AND bad > 0")
    gain = F.struct((F.col("bad") / F.col("n_bad") - F.col("good") / F.col("n_good")).alias("gain"), (-F.col("step")).alias("lenient"))
    return admitted.groupBy("stratum", "rule").agg(F.max_by("cutoff", gain).alias("cutoff"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``base_failed`` (under 20 words, or over 30 % of them repeated) and ``kept`` to measured documents.

    ``cutoffs`` has a row for each stratum and rule at most and is broadcast; strata are few, such as languages.
    """
    wide = cutoffs.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias("_cut_" + r) for r in RULES])
    rejected = reduce(Column.__or__, [F.coalesce(F.col(PREFIX + r) > F.col("_cut_" + r), F.lit(False)) for r in RULES])
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.join(F.broadcast(wide), F.col(stratum).eqNullSafe(F.col("stratum")), "left")
            .withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & ~rejected)
            .drop("stratum", *["_cut_" + r for r in RULES]))


def labelled(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Measured documents with their ``quality``; of several labels for an id the worst counts."""
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return measured.select("doc_id", "lang", *[PREFIX + r for r in RULES]).join(known, "doc_id")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows that the quality rules keep, with all their columns; cutoffs come from ``labels`` of these documents."""
    rows = documents.select(F.struct("*").alias("document"), "doc_id", "lang", "text")
    measured = written(with_measures(rows).drop("text"), "quality")
    cutoffs = choose_cutoffs(labelled(measured, labels), "lang", "quality")
    return judge(measured, cutoffs, "lang").filter("kept").select("document.*")
