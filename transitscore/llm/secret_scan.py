"""Finds secrets in texts: by patterns, and by how random a string looks.

Two character Markov models, one of random strings and one of ordinary identifiers, give the chance of
each character after the one before it. A string is reported if the logarithm of the ratio of its two
likelihoods is high enough. Everything is built from column expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscore.llm.expressions import before_each, let, totals_before

#: Kinds of secrets in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
#: Whole strings of 16 characters or more that have a digit, or a capital after a small letter.
UNUSUAL = (
    "(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9]|[A-Z]*+[a-z]++[A-Z])[A-Za-z0-9+/_=-]{16,}+"
)
#: Characters of a block of text. Places are found by block, so that no secret makes the whole text be walked again.
BLOCK = 4096
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def _codes(text: Column) -> Column:
    """The ASCII codes of a string's characters."""
    return F.transform(F.regexp_extract_all(text, F.lit("."), F.lit(0)), F.ascii)


def trained(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Fits both models to labelled ``samples`` (``text``, ``random``).

    Returns the log-likelihood ratio of each character after each other one, at 128 times the first
    ASCII code plus the second. Samples may be null or empty, and either label may be missing.
    """
    codes = samples.filter("random is not null").select("random", _codes(F.col("text")).alias("codes"))
    steps = codes.select("random", F.explode(F.arrays_zip(
        F.slice("codes", F.lit(1), F.greatest(F.size("codes") - 1, F.lit(0))).alias("a"),
        F.slice("codes", F.lit(2), F.greatest(F.size("codes") - 1, F.lit(0))).alias("b"),
    )).alias("step"))
    steps = steps.select("random", F.col("step.a"), F.col("step.b")).filter("a < 128 and b < 128")
    count = {(r.random, r.a, r.b): r["count"] for r in steps.groupBy("random", "a", "b").count().collect()}
    letters, out = [ord(c) for c in LETTERS], [0.0] * 128 * 128
    for a in letters:
        total = {kind: sum(count.get((kind, a, b), 0) for b in letters) + smoothing * len(letters) for kind in (True, False)}
        for b in letters:
            chance = {kind: (count.get((kind, a, b), 0) + smoothing) / total[kind] for kind in total}
            out[a * 128 + b] = round(log(chance[True] / chance[False]), 4)
    return out


def random_strings(spark: SparkSession, number: int = 3000) -> DataFrame:
    """Strings in the forms that keys mostly have: hexadecimal, base 64 and capitals with digits."""
    digest = F.sha2(F.col("id").cast("string").cast("binary"), 256)
    forms = (F.substring(digest, 1, 40), F.base64(F.unhex(digest)), F.upper(F.regexp_replace(F.base64(F.unhex(digest)), "[^A-Za-z2-7]", "")))
    return spark.range(number).select(F.explode(F.array(*forms)).alias("text"), F.lit(True).alias("random"))


def ordinary_strings(documents: DataFrame, id_col: str, text_col: str, sample: int) -> DataFrame:
    """The words of about ``sample`` documents, chosen by a hash of the id, without unusual ones."""
    share = min(1.0, sample / max(documents.count(), 1))
    chosen = documents.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    words = chosen.select(F.explode(F.regexp_extract_all(text_col, F.lit("[A-Za-z0-9+/_=-]{3,}"), F.lit(0))).alias("text"))
    return words.filter(~F.col("text").rlike(UNUSUAL)).withColumn("random", F.lit(False))


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """The matches of a pattern with their places in ``text``, in characters."""
    none = F.array().cast("array<struct<start:long,order:int,end:long,found:string>>")

    def placed(found: Column, between: Column) -> Column:
        # What lies before match i is i matches and i + 1 of the texts between them.
        return let(
            totals_before(F.zip_with(between, found, lambda b, f: F.length(b) + F.coalesce(F.length(f), F.lit(0)))),
            lambda before: F.transform(found, lambda f, i: let(
                F.get(before, i) + F.length(F.get(between, i)),
                lambda start: F.struct(
                    start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), (start + F.length(f)).alias("end"), f.alias("found")
                ),
            )),
        )

    matches = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: let(
        F.split(text, pattern), lambda between: placed(found, between)
    ))
    return F.when(text.rlike(pattern), matches).otherwise(none)


def secrets(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: DataFrame | None = None,
    evidence: float = 8.0, sample: int = 2000, found_col: str = "secrets",
) -> DataFrame:
    """``documents`` with a column ``found_col`` of what was found in each text.

    It is an array of ``kind``, ``start`` and ``end`` (characters, end exclusive), sorted by start:

    - ``assign``: a value of 12 characters or more given to a name such as ``password``
    - ``access``: a cloud access key id
    - ``hex``: 16 hexadecimal digits or more
    - ``random``: another string that looks random, with a log-likelihood ratio over ``evidence``

    ``samples`` are labelled strings to learn from; without them random ones are made and ordinary ones
    taken from about ``sample`` documents. Null and empty texts have no secrets. Each row is judged by
    itself, so repeated rows and null ids make no difference.
    """
    spark = documents.sparkSession
    if samples is None:
        samples = random_strings(spark).union(ordinary_strings(documents, id_col, text_col, sample))
    table = F.split(F.lit(",".join(map(str, trained(samples)))), ",").cast("array<double>")
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("ratio"))

    def ratio(text: Column) -> Column:
        return F.aggregate(_codes(text), start, lambda a, code: F.struct(
            code.alias("last"),
            (a["ratio"] + F.when(a["last"] < 0, 0.0).otherwise(F.get(table, a["last"] * 128 + code))).alias("ratio"),
        ), lambda a: a["ratio"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    value = F.regexp_extract
    assigned = F.filter(_spans(text, ASSIGNMENT, "assign"), lambda s: F.length(value(s["found"], ASSIGNMENT, 2)) >= 12)
    certain = F.concat(assigned, _spans(text, ACCESS_KEY, "access"), _spans(text, HEX, "hex"))

    def is_random(s: Column) -> Column:
        return s["order"] == KINDS.index("random")

    def apart(spans: Column) -> Column:
        """Sorted ``spans`` without the unusual strings that overlap with a certain one.

        Unusual strings lie apart from each other. So one overlaps if a certain span before it ends after its
        start, or if the very next span starts before its end.
        """
        ends = before_each(F.transform(spans, lambda s: F.when(is_random(s), 0).otherwise(s["end"])), lambda a, b: F.greatest(a, b))
        return let(ends, lambda end: F.filter(spans, lambda s, i: ~is_random(s) | (
            (F.get(end, i) <= s["start"]) & (F.coalesce(F.get(spans, i + 1)["start"], s["end"]) >= s["end"])
        )))

    def with_random(known: Column) -> Column:
        others = _spans(text, UNUSUAL, "random")
        both = let(others, lambda o: F.when((F.size(known) == 0) | (F.size(o) == 0), F.concat(known, o)).otherwise(
            let(F.array_sort(F.concat(known, o)), apart)
        ))
        return F.array_sort(F.filter(both, lambda s: ~is_random(s) | (ratio(s["found"]) > evidence)))

    names = F.array(*map(F.lit, KINDS))
    return documents.withColumn(found_col, F.transform(let(certain, with_random), lambda s: F.struct(
        F.get(names, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")
    )))


def without_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``documents`` with ``mark`` in place of each secret. Null texts stay null."""
    text = F.col(text_col)

    def cleaned(blocks: Column, ends: Column) -> Column:
        """What lies between the secrets, with marks. ``ends`` holds how far those before each one reach."""
        def between(start: Column, end: Column) -> Column:
            first, last = (F.floor(place / BLOCK).cast("int") for place in (start, end))
            head, tail = (F.coalesce(F.get(blocks, at), F.lit("")) for at in (first, last))
            skip = (start % BLOCK).cast("int")
            return F.when(first == last, F.substring(head, skip + 1, (end - start).cast("int"))).otherwise(F.concat(
                F.substring(head, skip + 1, F.lit(BLOCK)),
                F.array_join(F.slice(blocks, first + 2, last - first - 1), ""),
                F.substring(tail, F.lit(1), (end % BLOCK).cast("int")),
            ))

        gaps = F.transform("_secrets", lambda s, i: F.when(s["start"] >= F.get(ends, i), between(F.get(ends, i), s["start"])))
        reach = F.greatest(F.get(ends, F.size(ends) - 1), F.element_at("_secrets", -1)["end"])
        # A secret that begins inside another one has no gap before it, and array_join leaves nulls out.
        return F.array_join(F.concat(gaps, F.array(between(reach, F.length(text).cast("long")))), mark)

    ends = before_each(F.transform("_secrets", lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    clean = let(blocks, lambda cut: let(ends, lambda end: cleaned(cut, end)))
    found = secrets(documents, id_col, text_col, found_col="_secrets")
    return found.withColumn(text_col, F.when(F.size("_secrets") > 0, clean).otherwise(text)).select(documents.columns)
