"""Merkle-tree fingerprints of documents, built from column functions alone.

A text divides into sections at blank lines, into paragraphs at line ends, and
into runs of about eight words.  A run ends at a word whose hash has a fixed
remainder, so runs fall into step again after an inserted or deleted word.  Every
paragraph has a full hash of its text, every section a hash of its paragraphs'
hashes, and the root one of its sections'.  The fingerprint is the root followed
by the paragraphs' hashes in their structure, from which all other nodes follow:
equal roots mean equal texts, and where two trees differ, their branches name the
edited places.  Short hashes of the runs stand beside their paragraph's hash and
serve to tell how alike two texts are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcase.llm.frames import cut

#: A word with the white space after it, or leading white space.
WORD = r"\S++\s*+|\s++"
#: One word in so many ends a run.
RUN = 8


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it.

    Spark doesn't look for common parts inside functions on arrays.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(text: Column) -> Column:
    """``root:tree`` for a text; null counts as empty.

    In the tree, sections are joined by ``;`` and paragraphs by ``,``.  A paragraph
    is ``=``, its hash of 32 hexadecimal digits, and eight digits for each run.
    """
    def run(words: Column) -> Column:
        return F.left(F.md5(words.cast("binary")), F.lit(8))

    def marked(word: Column) -> Column:
        return F.when(F.pmod(F.xxhash64(F.rtrim(word)), F.lit(RUN)) == 0, F.concat(word, F.lit("\n"))).otherwise(word)

    def paragraph(line: Column) -> Column:
        # Lines hold no line ends, so these can mark the ends of runs.
        words = F.array_join(F.transform(F.regexp_extract_all(line, F.lit(WORD), F.lit(0)), marked), "")
        runs = F.transform(F.filter(F.split(words, "\n"), lambda r: r != ""), run)
        return F.concat(F.lit("="), F.md5(line.cast("binary")), F.array_join(runs, ""))

    def section(block: Column) -> Column:
        return F.array_join(F.transform(F.split(block, "\n"), paragraph), ",")

    tree = F.array_join(F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section), ";")
    return _rooted(tree)


def _rooted(tree: Column) -> Column:
    node = lambda children: F.md5(F.array_join(children, "").cast("binary"))
    sections = lambda t: F.transform(F.split(t, ";"), lambda s: node(F.transform(F.split(s, ","), lambda p: F.substring(p, 2, 32))))
    return _once(tree, lambda t: F.concat(node(sections(t)), F.lit(":"), t))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct runs that two fingerprints have in common, of the larger set; 1 for equal roots."""
    # Paragraphs' hashes match without the group, which gives empty strings.
    found = lambda tree: F.regexp_extract_all(F.substring_index(tree, ":", -1), F.lit("=[0-9a-f]{32}|([0-9a-f]{8})"), F.lit(1))
    runs = lambda tree: F.array_remove(F.array_distinct(found(tree)), "")
    share = _once(F.struct(runs(a).alias("a"), runs(b).alias("b")), lambda both: F.try_divide(
        F.size(F.array_intersect(both["a"], both["b"])), F.greatest(F.size(both["a"]), F.size(both["b"]))))
    return F.when(F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1), 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def edited_places(a: Column, b: Column) -> Column:
    """``section/paragraph`` numbers, from 0, at which two fingerprints differ; branches with equal hashes are not entered."""
    sections = lambda tree: F.split(F.substring_index(tree, ":", -1), ";")

    def within(pair: Column, s: Column) -> Column:
        lines = F.arrays_zip(F.split(pair["a"], ",").alias("a"), F.split(pair["b"], ",").alias("b"))
        places = F.transform(lines, lambda line, p: F.when(~line["a"].eqNullSafe(line["b"]), F.concat_ws("/", s, p)))
        return F.when(pair["a"].eqNullSafe(pair["b"]), F.array().cast("array<string>")).when(
            pair["a"].isNull() | pair["b"].isNull(), F.array(s.cast("string"))).otherwise(F.filter(places, F.isnotnull))

    return F.flatten(F.transform(F.arrays_zip(sections(a).alias("a"), sections(b).alias("b")), within))


def next_ids(sizes: DataFrame) -> DataFrame:
    """(id, n, next_id) of distinct ids with any n: the next smaller id; the least one is followed by the greatest.

    Ids of any type that sorts are dealt out by range, and the ranges' ends are
    joined up.
    """
    # Written once, as the numbers of the ranges must not change afterwards.
    placed = cut(sizes.repartitionByRange("id").withColumn("part", F.spark_partition_id()))
    before = F.lag("id").over(Window.partitionBy("part").orderBy("id"))
    ends = placed.groupBy("part").agg(F.max("id").alias("last"))
    every = Window.partitionBy(F.lit(0)).orderBy("part")
    ends = ends.select("part", F.coalesce(F.lag("last").over(every), F.max("last").over(
        every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("last"))
    return placed.withColumn("before", before).join(F.broadcast(ends), "part").select(
        "id", "n", F.coalesce("before", "last").alias("next_id"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they are.

    The edited text has its last half (rounded down) replaced by as many
    characters from the start of the next document, the one with the next
    smaller id; the least id is followed by the greatest.  Returns the id,
    ``n_chars``, ``edited_text``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.

    Null texts count as empty.  Of rows with the same id, the one whose text
    starts with the least characters stands for the next document.  A row with a
    null id is followed by an empty text.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    known = rows.where("id is not null")
    half = lambda n: F.floor(n / 2).cast("int")
    order = next_ids(known.groupBy("id").agg(F.max(F.length("text")).alias("n")))

    # Whole texts are dealt out once, by id; both joins below read that.  From there, only the start that the
    # document before needs moves on.  Fingerprints are made on both sides, as moving them costs more than that.
    before = order.select(F.col("next_id").alias("id"), F.col("id").alias("before"), half(F.col("n")).alias("n_start"))
    starts = (known.join(before, "id")
              .select(F.col("before").alias("id"), F.struct(F.left("text", "n_start").alias("start"), fingerprint(F.col("text")).alias("print")).alias("next"))
              .groupBy("id").agg(F.min("next").alias("next")))
    empty = F.struct(F.lit("").alias("start"), fingerprint(F.lit("")).alias("print"))
    joined = known.join(starts, "id").unionByName(rows.where("id is null").withColumn("next", empty))

    length = F.length("text")
    edited = F.concat(F.left("text", length - half(length)), F.left("next.start", half(length)))
    trees = joined.select("id", length.cast("long").alias("n_chars"), edited.alias("edited_text"), fingerprint(F.col("text")).alias("fingerprint"),
                          fingerprint(edited).alias("edited_fingerprint"), F.col("next.print").alias("next_fingerprint"))
    return trees.select(F.col("id").alias(id_col), "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
                        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
