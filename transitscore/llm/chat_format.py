"""Turns conversations into training dialogues, one for each participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitscore.llm.expressions import let, totals_before

#: Turns in a part of a long conversation, with those that it repeats from before.
PART_TURNS = 512
#: Turns just before a part that it repeats.
CONTEXT_TURNS = 4
SYSTEM = "system"


def _rendered(turns: Column, speaker: Column) -> Column:
    """The dialogue's text, and where ``speaker`` talks in it, other than in repeated turns."""

    def head(turn: Column) -> Column:
        role = F.when(turn["speaker"] == speaker, "assistant").when(turn["speaker"] == SYSTEM, SYSTEM)
        return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.concat(F.lit("user name="), turn["speaker"])), F.lit("\n"))

    pieces = F.transform(turns, lambda t: F.struct(
        head(t).alias("head"), F.concat(t["text"], F.lit("<|im_end|>")).alias("body"), ((t["speaker"] == speaker) & ~t["repeated"]).alias("own")
    ))

    def joined(own: Column) -> Column:
        lengths = F.transform(own, lambda p: F.length(p["head"]) + F.length(p["body"]) + 1)
        places = let(totals_before(lengths), lambda before: F.transform(own, lambda p, i: F.struct(
            p["own"].alias("own"), (F.get(before, i) + F.length(p["head"])).alias("start"),
            (F.get(before, i) + F.length(p["head"]) + F.length(p["body"])).alias("end"),
        )))
        return F.struct(
            F.array_join(F.transform(own, lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
            F.transform(F.filter(places, lambda p: p["own"]), lambda p: F.struct(p["start"], p["end"])).alias("learned"),
        )

    return let(pieces, joined)


def _with_context(parts: DataFrame) -> DataFrame:
    """For each part the turns to repeat from earlier ones: the last few, and the first and last system turn."""
    turns = F.transform("turns", lambda t: F.struct(F.col("first_turn").alias("first_turn"), t["place"], t["speaker"], t["text"]))
    ends = parts.select("id", "first_turn", "part", turns.alias("turns")).select(
        "id", "first_turn", "part", F.filter("turns", lambda t: t["speaker"] == SYSTEM).alias("system"),
        F.slice("turns", F.greatest(F.size("turns") - CONTEXT_TURNS + 1, F.lit(1)), CONTEXT_TURNS).alias("last"),
    )
    order = Window.partitionBy("id").orderBy("first_turn", "part")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Every part has a turn at least, so this many parts have enough.
    recent = F.flatten(F.collect_list("last").over(order.rowsBetween(-CONTEXT_TURNS, -1)))
    found = ends.select(
        "id", "first_turn", "part", recent.alias("recent"),
        F.first(F.get("system", F.lit(0)), ignorenulls=True).over(before).alias("opening"),
        F.last(F.get("system", F.size("system") - 1), ignorenulls=True).over(before).alias("latest"),
    )
    recent = F.slice("recent", F.greatest(F.size("recent") - CONTEXT_TURNS + 1, F.lit(1)), CONTEXT_TURNS)
    context = F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array("opening", "latest")), recent)))
    return found.select("id", "first_turn", "part", context.alias("context"))


def perspectives(
    conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Every conversation once for each participant, who speaks as the assistant in it.

    The others are users with their names, and ``system`` stays what it is and has no view of its own.
    Conversations over ``PART_TURNS`` turns come in parts of that many at most, so that one of any
    length is spread over tasks. Every participant has all parts, also those in which they are silent. A
    part begins with the ``CONTEXT_TURNS`` turns before it and the first and the last system turn so far;
    these are masked, as they are learned where they stand.

    Returns the id, ``first_turn`` (the number of the part's first turn), ``part`` (from 0), ``speaker``, ``text`` and ``learned``: the ``start`` and ``end``
    (characters, end exclusive) of what the assistant says, end mark included. All else is masked.

    Turns are sorted by number, then by speaker and text. A null speaker is called ``unknown``, a null
    text is empty, a null turn number counts as 0, and turns without a conversation id form one
    conversation. Repeated rows are repeated turns. Marks inside texts and names are broken up.
    """
    def plain(column: str, null: str) -> Column:
        return F.replace(F.coalesce(F.col(column).cast("string"), F.lit(null)), F.lit("<|"), F.lit("< |"))

    length = PART_TURNS - CONTEXT_TURNS - 2
    turn = F.coalesce(F.col(turn_col), F.lit(0)).cast("long")
    turns = conversations.select(
        F.col(id_col).alias("id"), turn.alias("turn"), F.floor(turn / length).alias("range"),
        F.regexp_replace(plain(speaker_col, "unknown"), "\\s+", " ").alias("speaker"), plain(text_col, "").alias("text"),
    )

    def joined(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        right = right.withColumnsRenamed({k: f"own_{k}" for k in keys})
        same = [F.col(k).eqNullSafe(F.col(f"own_{k}")) for k in keys]
        return left.join(right, same).drop(*(f"own_{k}" for k in keys))

    # A turn's place is counted within a range of turn numbers, then over the ranges before it.
    place = F.row_number().over(Window.partitionBy("id", "range").orderBy("turn", "speaker", "text"))
    earlier = Window.partitionBy("id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = turns.groupBy("id", "range").agg(F.count("*").alias("n")).select(
        "id", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    placed = joined(turns.withColumn("place", place), sizes, "id", "range").withColumn("place", F.col("place") + F.col("before"))
    parts = placed.groupBy("id", F.floor((F.col("place") - 1) / length).alias("part")).agg(
        F.min("turn").alias("first_turn"), F.array_sort(F.collect_list(F.struct("place", "speaker", "text"))).alias("turns")
    )
    speakers = turns.filter(F.col("speaker") != SYSTEM).groupBy("id").agg(F.collect_set("speaker").alias("speakers"))

    def marked(turns: str, repeated: bool) -> Column:
        return F.transform(turns, lambda t: F.named_struct(
            F.lit("speaker"), t["speaker"], F.lit("text"), t["text"], F.lit("repeated"), F.lit(repeated)
        ))

    # Whole parts are joined by part, so that a very long conversation does not meet in one task.
    views = joined(parts, joined(_with_context(parts), speakers, "id"), "id", "first_turn", "part").select(
        "id", "first_turn", "part", F.concat(marked("context", True), marked("turns", False)).alias("turns"), F.explode("speakers").alias("speaker")
    )
    return views.withColumn("view", _rendered(F.col("turns"), F.col("speaker"))).select(
        F.col("id").alias(id_col), "first_turn", "part", "speaker", "view.text", "view.learned"
    )
