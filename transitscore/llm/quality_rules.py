"""Quality rules whose cutoffs keep a promise: hardly any good document is rejected.

Labelled documents test all rules together, in a fixed order from the loosest cutoffs to the strictest. For
each stratum the last ones are taken up to which the share of rejected good documents is below a limit with
high confidence, by the exact binomial tail. Tests in a fixed order that end at the first failure need no
correction for their number, only for that of strata. A rule can be unfit for a stratum, as that of long
words is where no spaces stand between words, so a small part of the allowed error goes to tests without
some of the rules. Everything is built from column expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitscore.llm.expressions import SPACE, let, split_words
from transitscore.sources.tables import stored

#: What each rule limits, for a document's counts, scaled so that equal cutoffs are about equally strict.
RULES = {
    "symbols": "10 * n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1) / 40",
}
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
#: The part of the allowed error for tests of all rules together; the rest is for those of fewer rules.
ALL_RULES = 0.8


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of three that the text has twice or more."""

    def covered(runs: Column) -> Column:
        # Equal runs are neighbours once sorted; what they cover follows from their places in order.
        sorted_runs = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(sorted_runs, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda r, k: F.coalesce(F.get(s, k + 1)["h"] == r["h"], F.lit(False))
                     | F.coalesce(F.get(s, k - 1)["h"] == r["h"], F.lit(False))),
            lambda r: r["i"],
        )))
        return let(repeated, lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))),
            F.lit(0).cast("long"), lambda a, b: a + b,
        ))

    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(covered(r)))
    )


def text_counts(text: Column) -> Column:
    """Counts of a text as a struct; words are separated by ASCII white space.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words in
    runs of three that occur twice or more).
    """
    whole = F.coalesce(text, F.lit(""))

    def counts(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
        symbols = F.length(t) - F.length(F.translate(t, "#*$%&|<>", ""))
        return let(split_words(t), lambda words: let(lines, lambda own: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            F.size(own).cast("long").alias("n_lines"),
            (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
        )))

    return let(whole, counts)


def binomial_tail(hits: Column, draws: Column, chance: float) -> Column:
    """The probability of at most ``hits`` in ``draws`` of the given chance (0 < chance < 1)."""
    start = F.struct(
        (draws * F.log(F.lit(1 - chance))).alias("term"), F.exp(draws * F.log(F.lit(1 - chance))).alias("sum")
    )

    def step(a: Column, j: Column) -> Column:
        term = a["term"] + F.log((draws - j + 1) / j) + F.log(F.lit(chance / (1 - chance)))
        return F.struct(term.alias("term"), (a["sum"] + F.exp(term)).alias("sum"))

    steps = F.filter(F.sequence(F.lit(0).cast("long"), hits), lambda j: j > 0)
    return F.aggregate(steps, start, step, lambda a: a["sum"])


def safe_cutoffs(
    counts: DataFrame, labels: DataFrame, id_col: str, stratum: str, label_col: str = "quality",
    rejected: float = 0.02, error: float = 0.05,
) -> DataFrame:
    """For each ``stratum`` the strictest safe cutoff of each rule; null where no cutoff is safe.

    With a confidence of 1 - ``error`` all rules together reject at most a share of ``rejected`` of each
    stratum's good documents.
    """
    good = counts.join(labels.filter(F.col(label_col) == 1).select(id_col), id_col)
    steps = F.array(*map(F.lit, reversed(CUTOFFS)))

    def passed(rule: str) -> Column:
        """How many steps a document passes before the rule rejects it."""
        return F.size(F.filter(steps, lambda cutoff: F.expr(rule) <= cutoff))

    cells = good.select(stratum, *(passed(rule).alias(r) for r, rule in RULES.items())).groupBy(stratum, *RULES).agg(F.count("*").alias("docs"))
    groups = [group for size in range(1, len(RULES) + 1) for group in combinations(RULES, size)]
    least = F.array(*(F.array_min(F.array(*group)) for group in groups))
    over = [F.sum(F.when(F.col("least") <= k, F.col("docs")).otherwise(0)).alias(f"over_{k}") for k in range(len(CUTOFFS))]
    tested = cells.select(stratum, "docs", F.posexplode(least).alias("group", "least")).groupBy(stratum, "group").agg(F.sum("docs").alias("n"), *over)
    parts = F.when(F.col("group") == len(groups) - 1, ALL_RULES).otherwise((1 - ALL_RULES) / (len(groups) - 1))
    allowed = parts * (error / max(counts.select(stratum).distinct().count(), 1))

    def safe(k: int) -> Column:
        hits = F.col(f"over_{k}")
        return F.when(hits < rejected * F.col("n"), binomial_tail(hits, F.col("n"), rejected) <= allowed).otherwise(False)

    safe_steps = F.coalesce(*(F.when(~safe(k), k) for k in range(len(CUTOFFS))), F.lit(len(CUTOFFS)))
    size = F.get(F.array(*(F.lit(len(group)) for group in groups)), F.col("group"))
    best = tested.select(stratum, "group", safe_steps.alias("steps"), size.alias("size")).groupBy(stratum).agg(
        F.max(F.struct((F.col("steps") * F.col("size")).alias("total"), "size", "steps", "group")).alias("best")
    )
    return best.select(stratum, *(
        F.when(F.col("best.group").isin([i for i, group in enumerate(groups) if r in group]), F.get(steps, F.col("best.steps") - 1)).alias(f"most_{r}")
        for r in RULES
    ))


def judged_quality(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
    label_col: str = "quality", rejected: float = 0.02, error: float = 0.05,
) -> DataFrame:
    """The counts of every document, and whether it passes the rules of its stratum.

    Returns a row for each input row: the id, the stratum, the counts of :func:`text_counts` and
    ``passes``. A stratum without enough labelled good documents has no safe cutoffs, so all of its
    documents pass. A null stratum is one of its own. Null and empty texts have counts of 0 and pass.
    Null ids teach nothing; repeated rows are judged alike.
    """
    docs = documents.select(
        F.col(id_col), F.col(stratum_col).alias("stratum"), text_counts(F.col(text_col)).alias("counts")
    )
    counts = stored(docs, "text-counts").select(id_col, "stratum", "counts.*")
    cutoffs = safe_cutoffs(counts, labels, id_col, "stratum", label_col, rejected, error).withColumnRenamed("stratum", "own")
    passes = F.lit(True)
    for name, rule in RULES.items():
        passes = passes & F.coalesce(F.expr(rule) <= F.col(f"most_{name}"), F.lit(True))
    return counts.join(cutoffs, F.col("stratum").eqNullSafe(F.col("own")), "left").select(counts.columns + [passes.alias("passes")])
