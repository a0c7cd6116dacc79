"""Line dedup: multi-line passages that repeat anywhere in the corpus are kept once.

A passage of two or more lines repeats exactly where each pair of neighbouring
lines in it does, so pairs are looked up and passages of any length are found,
wherever they stand in otherwise different texts. Passages with little text stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.text import let

MIN_CHARS = 40  # of a passage that counts as repeated


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_pairs(text: Column) -> Column:
    """Each line of ``text`` with the next one: a SHA-256 ``digest`` of both, and how long each is.

    Equal digests mean equal lines.
    """
    lines = F.transform(split_lines(text), lambda line: F.struct(F.sha2(line, 256).alias("digest"), F.length(line).alias("chars")))

    def pair(line: Column, following: Column) -> Column:
        return F.struct(F.unhex(F.sha2(F.concat(line["digest"], following["digest"]), 256)).alias("digest"),
                        line["chars"].alias("chars"), following["chars"].alias("next_chars"))

    return let(lines, lambda d: F.transform(F.slice(d, F.lit(1), F.size(d) - 1), lambda line, i: pair(line, F.get(d, i + 1))))


def drop_repeated_chunks(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with every repeated passage of two or more lines left only where it comes first.

    A line goes if it and a neighbour also stand together at a smaller
    ``(doc_id, position)``, and the lines that go with it, one after the other, hold
    ``min_chars`` characters or more. So closing braces and blank lines, which
    repeat everywhere, stay. All lines are judged on the input, and the first copy of
    a line always stays. ``text`` is replaced by what is left (null becomes empty),
    and ``n_lines`` and ``n_removed_lines`` are added; all other columns stay, but
    for any of those two names. Rows that repeat a ``doc_id`` share its decisions,
    and a row without one loses nothing.
    """
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    rows = docs.select("doc_id", "text", row)
    named = rows.where("doc_id IS NOT NULL")
    pairs = named.select("doc_id", F.posexplode(line_pairs(F.col("text"))).alias("position", "pair")).select(
        "doc_id", "position", F.col("pair.digest").alias("pair"), "pair.chars", "pair.next_chars")
    place = F.struct("doc_id", "position")
    repeated = pairs.groupBy("pair").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    in_order = Window.partitionBy("doc_id").orderBy("position")
    removed = (
        pairs.join(repeated, "pair").where(place > F.col("first")).select("doc_id", "position", "chars", "next_chars").distinct()
        .withColumn("passage", F.col("position") - F.row_number().over(in_order))
        .groupBy("doc_id", "passage").agg(F.min("position").alias("first"), F.max("position").alias("last"),
                                          F.sum("chars").alias("chars"), F.max_by("next_chars", "position").alias("last_chars"))
        .where(F.col("chars") + F.col("last_chars") >= min_chars)
        .groupBy(F.col("doc_id").alias("removed_from")).agg(F.collect_list(F.sequence("first", F.col("last") + 1)).alias("removed")))

    def left(lines: Column) -> Column:
        kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.flatten("removed")), lambda i: F.get(lines, i))
        return let(F.when(F.col("removed").isNull(), lines).otherwise(kept), lambda kept_lines: F.struct(
            F.array_join(kept_lines, "\n").alias("text"), F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(kept_lines)).cast("long").alias("n_removed_lines")))

    whole_rows = rows.where("doc_id IS NULL").withColumn("removed", F.lit(None).cast("array<array<int>>"))
    return (
        named.join(removed, F.col("doc_id") == F.col("removed_from"), "left").drop("removed_from").unionByName(whole_rows)
        .select("row", let(split_lines(F.col("text")), left).alias("left"))
        .select(*[F.col("left.text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns
                  if name not in ("n_lines", "n_removed_lines")], "left.n_lines", "left.n_removed_lines"))
