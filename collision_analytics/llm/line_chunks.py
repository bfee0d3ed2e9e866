"""Removing passages that repeat across documents, with DataFrame functions only.

A text is a row of sentences; lines end sentences too. A rolling hash runs over every two sentences, and
the smallest of any three neighbouring hashes is a boundary, as is one of long sentences or at a line's
end. What is cut this way depends on the sentences alone, so a passage has the same boundaries wherever
it stands. Chunks around boundaries that an earlier document has too are then compared text with text,
as far as both documents agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collision_analytics.workspace import run_dir

PASSAGE_WORDS = 50
"""So many words are a passage, even on one line."""
_LEAST = -(2**63)
_SLOTS = 2**20
_REACH = PASSAGE_WORDS
"""Documents are compared for so many sentences beyond their outermost common boundaries: a passage of single words."""
_ENDS = (". ", "! ", "? ", "。", "！", "？")
"""A sentence ends after one of these, blank included; the text's end is one too."""


def _split(text: Column, unit: Callable[[Column, Column], Column]) -> Column:
    """`unit` of each sentence and the number of its line."""

    def said(line: Column) -> Column:
        # No line holds a line break, so it can part the sentences: far cheaper than a pattern for them.
        for end in _ENDS:
            line = F.replace(line, F.lit(end), F.lit(end + "\n"))
        return F.split(line, "\n", -1)

    return F.flatten(F.transform(F.split(text, "\n", -1), lambda line, i: F.transform(said(line), lambda s: unit(s, i))))


def _sentences(text: Column) -> Column:
    """The sentences that aren't blank, each with the number of its line."""
    return F.filter(_split(text, lambda said, i: F.struct(i.alias("line"), said.alias("said"))), lambda u: F.trim(u.said) != "")


def _words(said: Column) -> Column:
    """How many words a sentence without outer blanks has."""
    return F.octet_length(said) - F.octet_length(F.replace(said, F.lit(" "))) + 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _boundaries(texts: DataFrame) -> DataFrame:
    """(key, place, hash): the boundaries in each text; `place` is the number of the sentence before it."""
    bare = lambda said, i: F.struct(i.alias("line"), F.trim(said).alias("said"), _words(F.trim(said)).alias("words"))
    rows = texts.select("key", F.filter(_split(F.col("text"), bare), lambda u: u.said != "").alias("units"))

    def rolling(unit: Column, i: Column) -> Column:
        following = F.get("units", i + 1)
        # Of three sentences with enough words for a passage, two neighbours have half of them.
        certain = (unit.words + following.words >= PASSAGE_WORDS // 2) | (unit.line != following.line)
        value = F.xxhash64(unit.said, following.said)
        # Certain boundaries are negative, and so the smallest wherever they are.
        return F.when(certain, value.bitwiseOR(F.lit(_LEAST))).otherwise(value.bitwiseAND(F.lit(~_LEAST)))

    several = F.slice("units", 1, F.greatest(F.size("units") - 1, F.lit(0)))
    rows = rows.withColumn("hashes", F.transform(several, rolling))

    def smallest(own: Column, i: Column) -> Column:
        """Where the smallest of three hashes from `i` on is; beyond the end there is none."""
        second, third = (F.coalesce(F.get("hashes", i + k), F.lit(~_LEAST)) for k in (1, 2))
        return F.when((own <= second) & (own <= third), i).when(second <= third, i + 1).otherwise(i + 2)

    every = F.sequence(F.lit(0), F.size("units"))
    certain = F.filter(every, lambda i: F.get("hashes", i) < 0)
    chosen = F.array_distinct(F.concat(F.transform("hashes", smallest), certain))
    # A sentence that is a passage by itself has no neighbours to rely on.
    alone = F.filter(every, lambda i: F.get("units", i)["words"] >= PASSAGE_WORDS)
    return rows.select(
        "key",
        F.inline(
            F.concat(
                F.transform(chosen, lambda i: F.struct(i.alias("place"), F.get("hashes", i).alias("hash"))),
                F.transform(alone, lambda i: F.struct(i.alias("place"), F.xxhash64(F.get("units", i)["said"]).alias("hash"))),
            )
        ),
    )


def _stretches(boundaries: DataFrame) -> DataFrame:
    """(key, source, shift, low, high): where a text has boundaries of an earlier one, or of its own again.

    The earlier text, `source`, has each of them `shift` sentences further on. The first place of a hash is
    found by partial aggregation and joined back, so that a common passage makes no large group.
    """
    first = boundaries.groupBy("hash").agg(F.min(F.struct("key", "place")).alias("first"), F.count("*").alias("places"))
    shared = boundaries.join(first.where("places > 1"), "hash").repartition("key")
    # What a text repeats is looked for in the text itself, a passage of single words away if it can be,
    # so that a sentence said over and over is one stretch.
    own = Window.partitionBy("key", "hash").orderBy("place")
    far = F.max("place").over(own.rangeBetween(Window.unboundedPreceding, -PASSAGE_WORDS))
    begun = F.min("place").over(own.rowsBetween(Window.unboundedPreceding, -1))
    shared = shared.withColumn("before", F.coalesce(far, begun))
    again = F.col("before").isNotNull()
    return (
        shared.where(again | (F.col("key") != F.col("first.key")))
        .withColumn("source", F.when(again, F.col("key")).otherwise(F.col("first.key")))
        .withColumn("shift", F.when(again, F.col("before")).otherwise(F.col("first.place")) - F.col("place"))
        .groupBy("key", "source", "shift")
        .agg(F.min("place").alias("low"), F.max("place").alias("high"))
    )


def _repeated(stretch: Column) -> Column:
    """Runs of sentences (from, to) that the text shares with one stretch of an earlier one, if they make a passage.

    `bare`, its sentences without outer blanks, and `line_starts` are those of the text. What is said earlier in the text itself isn't sent along.
    """
    said = lambda i: F.get("bare", i)
    earlier = lambda i: F.when(stretch.within, said(i + stretch.shift)).otherwise(F.get(stretch.said, i - stretch.start))
    end = F.least(stretch.end, F.size("bare"))
    places = F.sequence(stretch.start, F.greatest(end - 1, stretch.start))
    differ = F.filter(places, lambda i: ~F.coalesce(said(i) == earlier(i), F.lit(False)))
    edges = F.concat(F.array(stretch.start - 1), differ, F.array(end))
    runs = _let(edges, lambda all_: F.transform(all_, lambda edge, k: F.struct((edge + 1).alias("from"), F.get(all_, k + 1).alias("to"))))

    def passage(start: Column, end: Column) -> Column:
        some = F.slice("bare", start + 1, F.greatest(end - start, F.lit(0)))
        words = F.aggregate(some, F.lit(0), lambda total, said: total + _words(said))
        whole_lines = F.size(F.filter("line_starts", lambda at: at.between(start, end))) - 1
        return (end - start >= PASSAGE_WORDS) | (words >= PASSAGE_WORDS) | (whole_lines >= 2)

    # Within one text, what comes again at some distance counts only if a passage fits in between.
    apart = ~stretch.within | passage(stretch.low + stretch.shift, stretch.low)
    return F.filter(runs, lambda r: (r["to"] > r["from"]) & passage(r["from"], r["to"]) & apart)


def remove_repeated_chunks(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`documents` without passages that stand earlier in the table.

    A passage is two or more whole lines, or sentences in a row of `PASSAGE_WORDS` words or more, on
    any number of lines; words are parted by blanks. The first of equal passages stays: that of the
    smallest key, then the one nearest the text's start. Blanks around sentences and blank lines don't
    count. `removed_lines` says how many lines fewer a text has, and a text may end up empty. Null texts
    stay null, and rows without a key lose nothing. A column `removed_lines` is replaced.
    """
    folder = run_dir(documents.sparkSession, "repeated_passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """`rows` written and read back, so that they are worked out once."""
        rows.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.parquet(f"{folder}/{name}")

    kept = [c for c in documents.columns if c.lower() != "removed_lines"]
    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    stretches = stored(_stretches(stored(_boundaries(texts), "boundaries")), "stretches").select(
        "*",
        (F.col("key") == F.col("source")).alias("within"),
        F.greatest(F.col("low") - _REACH, -F.col("shift"), F.lit(0)).alias("start"),
        (F.col("high") + 2 + _REACH).alias("end"),
    )
    chunk = lambda said: F.struct("within", "start", "end", "low", "shift", said.alias("said")).alias("chunk")
    own = stretches.where("within").select("key", chunk(F.lit(None).cast("array<string>")))
    others = stretches.where("NOT within")
    wanted = others.select("source").distinct()
    # Most texts are nobody's source. A list of at most _SLOTS numbers keeps the bulk of them from being moved.
    slot = F.pmod(F.xxhash64("source"), F.lit(_SLOTS)).alias("slot")
    likely = texts.select(F.col("key").alias("source"), "text").withColumn("slot", slot)
    likely = likely.join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi")
    # Each source is split once, however many texts repeat it.
    said = F.transform(_sentences(F.col("text")), lambda u: F.trim(u.said)).alias("said")
    sources = likely.join(wanted, "source", "left_semi").select("source", said)
    part = F.slice("said", F.col("start") + F.col("shift") + 1, F.col("end") - F.col("start"))
    others = others.join(sources, "source").select("key", chunk(part))
    chunks = own.unionByName(others).groupBy("key").agg(F.collect_list("chunk").alias("chunks"))

    # The input's own columns travel in `row`, so their names can't clash with those used here.
    carried = [c for c in kept if c != text] or [F.lit(None).alias("none")]
    rows = documents.select(F.struct(*carried).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    found = rows.join(chunks, "key", "left").withColumn("units", _sentences(F.when(F.col("chunks").isNotNull(), F.col("text"))))
    everything = F.slice(F.sequence(F.lit(0), F.size("units")), 1, F.size("units"))
    new_line = lambda i: (i == 0) | (F.get("units", i - 1)["line"] != F.get("units", i)["line"])
    found = found.withColumn("bare", F.transform("units", lambda u: F.trim(u.said))).withColumn("everything", everything).withColumn("line_starts", F.concat(F.filter("everything", new_line), F.array(F.size("units"))))
    runs = F.flatten(F.transform("chunks", _repeated))
    gone = F.flatten(F.transform(runs, lambda r: F.sequence(r["from"], r["to"] - 1)))
    found = found.withColumn("gone", gone)
    changed = F.coalesce(F.size("gone") > 0, F.lit(False))
    found = found.withColumn("stays", F.when(changed, F.array_except("everything", "gone")))

    def after_last(at: Column, k: Column) -> Column:
        """The sentence with the line breaks before it; where something is gone, at most one is left."""
        last = F.get("stays", k - 1)
        breaks = F.get("units", at)["line"] - F.get("units", last)["line"]
        breaks = F.when(at == last + 1, breaks).otherwise(F.least(breaks, F.lit(1)))
        return F.concat(F.repeat(F.lit("\n"), F.when(k > 0, breaks).otherwise(0)), F.get("units", at)["said"])

    found = found.withColumn("shorter", F.array_join(F.transform("stays", after_last), ""))
    lines = lambda column: F.size(F.split(column, "\n", -1))
    left = F.when(F.size("stays") > 0, lines("shorter")).otherwise(0)
    new_text = F.when(changed, F.col("shorter")).otherwise(F.col("text"))
    removed = F.when(changed, lines("text") - left).otherwise(0)
    # As a generated row the result is a barrier: a caller's filter on it isn't worked into all the steps above.
    result = F.inline(F.array(F.struct(new_text.alias("new_text"), removed.alias("removed_lines"))))
    return found.select("row", result).select(
        *(F.col("new_text").alias(c) if c == text else F.col("row")[c].alias(c) for c in kept), "removed_lines"
    )
