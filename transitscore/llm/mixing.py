"""Rates at which documents are read so that their domains reach target shares of all words.

Most documents have no domain label, so a classifier gives each its chances of belonging to every domain.
A document then counts towards all domains by these chances. The rates are the nonnegative ones nearest to
1 whose expected domain totals match the targets, found by projected gradient steps on least squares; each
step is one sum over all documents. Everything is built from column expressions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitscore.llm.expressions import let, split_words
from transitscore.sources.tables import stored

#: Labelled documents of each domain that the classifier learns from, at most (on average).
SAMPLE = 3000
#: Telling words that each domain adds to the classifier.
TELLING = 60


def _telling_words(sample: DataFrame, domains: list[str]) -> list[tuple[str, list[float]]]:
    """The words that tell domains apart best, with their share of each domain's documents."""
    words = sample.select("domain", F.explode(F.array_distinct("words")).alias("word"))
    size = {r.domain: r.n for r in sample.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    total = sum(size.values())
    held = words.groupBy("word").agg(F.count("*").alias("n"), *(F.count_if(F.col("domain") == d).alias(f"n_{k}") for k, d in enumerate(domains)))
    shares = held.select("word", *(((F.col(f"n_{k}") + 0.5) / (size.get(d, 0) + 1)).alias(f"in_{k}") for k, d in enumerate(domains)), *(
        ((F.col("n") - F.col(f"n_{k}") + 0.5) / (total - size.get(d, 0) + 1)).alias(f"out_{k}") for k, d in enumerate(domains)
    ))
    found: dict[str, list[float]] = {}
    for k in range(len(domains)):
        gain = (F.col(f"in_{k}") - F.col(f"out_{k}")) * F.log(F.col(f"in_{k}") / F.col(f"out_{k}"))
        best = shares.filter(F.col(f"in_{k}") > F.col(f"out_{k}")).orderBy(gain.desc(), "word").limit(TELLING)
        for row in best.collect():
            found[row.word] = [row[f"in_{j}"] for j in range(len(domains))]
    return sorted(found.items())


def domain_chances(documents: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, list[str]]:
    """The chance of each document to belong to each domain of ``labelled`` (the id and ``domain``).

    A naive Bayes classifier over the presence of telling words, fitted to a sample of labelled
    documents. Returns the documents' ids, ``n_words`` and ``chances``, and the order of domains in the
    latter. Null texts have no words. Every domain with a labelled document counts.
    """
    docs = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = docs.select(id_col).join(labelled.select(id_col, "domain").filter("domain is not null"), id_col)
    size = {r.domain: r.n for r in known.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    domains = sorted(size)
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    chosen = F.lit(False)
    for domain, n in size.items():
        chosen = chosen | ((F.col("domain") == domain) & (place < int(1_000_000 * min(1, SAMPLE / n))))
    sample = stored(docs.join(F.broadcast(known.filter(chosen)), id_col).select("domain", split_words(F.col("text")).alias("words")), "domain-sample")
    telling = _telling_words(sample, domains)
    total = sum(size.values())
    base = [log(size[d] / total) + sum(log(1 - min(s[k], 0.999)) for _, s in telling) for k, d in enumerate(domains)]
    names = F.array(*(F.lit(w) for w, _ in telling)).cast("array<string>")
    weights = [F.array(*(F.lit(log(s[k] / (1 - min(s[k], 0.999)))) for _, s in telling)).cast("array<double>") for k in range(len(domains))]

    def log_chance(places: Column, base: float, own: Column) -> Column:
        return F.aggregate(places, F.lit(base), lambda a, i: a + F.get(own, i))

    def chances(words: Column) -> Column:
        places = F.transform(F.array_intersect(words, names), lambda w: F.array_position(names, w).cast("int") - 1)
        logs = let(places, lambda p: F.array(*(log_chance(p, b, own) for b, own in zip(base, weights))))
        shares = let(logs, lambda own: let(F.array_max(own), lambda most: F.transform(own, lambda x: F.exp(x - most))))
        return let(shares, lambda own: let(F.aggregate(own, F.lit(0.0), lambda a, b: a + b), lambda s: F.transform(own, lambda x: x / s)))

    found = let(split_words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), (
        chances(w) if domains else F.array().cast("array<double>")).alias("chances")))
    return stored(docs.select(id_col, found.alias("found")).select(id_col, "found.*"), "domain-chances"), domains


def fitted_rates(members: DataFrame, targets: list[float], tolerance: float = 1e-3, most_steps: int = 25) -> Column:
    """The rate of each row of ``members`` (``n_words``, ``chances``) as a column expression.

    The steps go down the squared distance between expected totals and ``targets`` (in words), measured
    in how domains overlap in the documents whose rate can still fall, so that small domains converge as
    fast as large ones. They end when all totals are within ``tolerance`` of their sum, when a step hardly
    gets nearer (targets that no rates can meet), or after ``most_steps``.
    """
    size = len(targets)
    share = [F.get("chances", F.lit(k)) for k in range(size)]
    pairs = [(k, j) for k in range(size) for j in range(k, size)]
    rate, before = F.lit(1.0), float("inf")
    for _ in range(most_steps):
        free = F.when(rate > 0, F.col("n_words")).otherwise(0)
        sums = [s or 0.0 for s in members.agg(
            *(F.sum(F.col("n_words") * rate * s) for s in share), *(F.sum(free * share[k] * share[j]) for k, j in pairs)
        ).first()]
        missing = np.array(sums[:size]) - targets
        away = np.abs(missing).max() / max(sum(targets), 1e-9)
        if away <= tolerance or away > 0.98 * before:
            break
        before = away
        common = np.zeros((size, size))
        for (k, j), value in zip(pairs, sums[size:]):
            common[k, j] = common[j, k] = value
        step = np.linalg.lstsq(common, missing, rcond=1e-9)[0]
        rate = F.greatest(F.lit(0.0), rate - sum((s * float(x) for s, x in zip(share, step)), F.lit(0.0)))
    return rate


def mixed_to_targets(
    documents: DataFrame, labelled: DataFrame, weights: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How often each document should be read for its domains to have the given shares of all words.

    ``labelled`` has the ``domain`` of some ids, ``weights`` the wanted share of each domain; shares of
    domains without any labelled document can't be reached: a warning names them, and their shares go to the
    others in proportion. The number of words read stays
    that of the corpus. Returns a row for each input row: the id, ``n_words``, ``domains`` (the chance of
    each, by name) and ``rate`` (0 or more). Documents without words, and all documents where nothing is
    labelled, keep what the fit gives them, at least 0. Repeated rows get equal rates; null ids get one too.
    """
    members, domains = domain_chances(documents, labelled, id_col, text_col)
    unreachable = sorted(d for d, weight in weights.items() if weight > 0 and d not in domains)
    if unreachable:
        logging.getLogger(__name__).warning("No labelled documents, so shares can't be reached: %s", ", ".join(unreachable))
    wanted = [max(weights.get(d, 0.0), 0.0) for d in domains]
    total = members.agg(F.sum("n_words")).first()[0] or 0
    rate = fitted_rates(members, [total * w / sum(wanted) for w in wanted]) if sum(wanted) else F.lit(1.0)
    names = F.array(*map(F.lit, domains)).cast("array<string>")
    return members.select(id_col, "n_words", F.map_from_arrays(names, "chances").alias("domains"), rate.alias("rate"))
