"""Quality rules: a table of thresholds, compiled into one projection over a text's measures.

A rule compares a count with a number, or with a percentage of another count, so
that verdicts are exact.  All of it runs as Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcase.llm.frames import ROW, nested, unnested

BLANK = r"[\x20\x09-\x0D]"
#: The commonest function words of English, French, German and Spanish.
STOP_WORDS = """a and are as for from in is it of on that the this to was with
    au dans des du en est et la le les pas pour que un une
    auf das dem den der die ein eine für im ist mit und von zu
    con de del el las los no por se y""".split()


class Rule(NamedTuple):
    """``count`` must lie between ``least`` and ``most``, in per cent of ``per`` if that is given."""

    name: str
    count: str
    per: str | None = None
    least: int | None = None
    most: int | None = None

    def broken(self) -> Column:
        value = F.col(self.count) if self.per is None else 100 * F.col(self.count)
        limit = F.lit(1) if self.per is None else F.col(self.per)
        tests = [value < self.least * limit] if self.least is not None else []
        tests += [value > self.most * limit] if self.most is not None else []
        return tests[0] if len(tests) == 1 else tests[0] | tests[1]


RULES = [
    Rule("few words", "n_words", least=10),
    Rule("repeated words", "n_repeat_words", "n_words", most=20),
    Rule("word length", "word_chars", "n_words", least=200, most=1500),
    Rule("symbols", "n_symbols", "n_words", most=10),
    Rule("exclamations", "n_exclamations", "n_words", most=20),
    Rule("capitals", "n_capitals", "word_chars", most=40),
    Rule("stop words", "n_stop_words", "n_later_words", least=4),
    Rule("doubled words", "n_doubled_words", "n_words", most=20),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=50),
    Rule("bullet lines", "n_bullet_lines", "n_lines", most=90),
    Rule("cut-off lines", "n_cut_lines", "n_lines", most=30),
]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use).getItem(0)


def repeated_words(words: Column, size: int = 5) -> Column:
    """Words that lie in a run of ``size`` words found twice or more in the text, the first find included."""
    def starts(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        pairs = _once(placed, lambda p: F.zip_with(
            p, F.slice(p, 2, F.size(p)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"]))))
        return F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))))

    def covered(first: Column) -> Column:
        # A run adds its words up to the start of the next repeated run; the last one adds all.
        steps = F.zip_with(first, F.slice(first, 2, F.size(first)), lambda a, b: F.least(F.lit(size), b - a))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(all_words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(all_words) - size + 1),
                           lambda at: F.xxhash64(F.slice(all_words, at, size)))
        found = _once(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), _once(starts(r), covered)).otherwise(0))
        return F.when(F.size(all_words) > size, found).otherwise(0)

    return _once(words, count)


def measured(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` with the counts that rules compare, all long; a null text counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = texts.withColumn("_text", whole).withColumn("_words", F.array_remove(F.split("_text", f"{BLANK}+"), ""))
    found = found.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    matches = lambda pattern: F.regexp_count("_text", F.lit(pattern))
    lines_like = lambda pattern: F.size(F.filter("_lines", lambda line: line.rlike(pattern)))
    counts = {
        "n_words": F.size("_words"), "n_lines": F.size("_lines"),
        "word_chars": F.length("_text") - matches(BLANK),
        "n_symbols": matches(r"[#*$%&|<>]"), "n_exclamations": matches("!"), "n_capitals": matches(r"\p{Lu}"),
        "n_stop_words": F.size(F.filter("_words", lambda word: F.lower(word).isin(STOP_WORDS))),
        # Short texts can do without stop words, so the first 25 words ask for none.
        "n_later_words": F.greatest(F.size("_words") - 25, F.lit(0)),
        "n_doubled_words": F.size(F.filter(F.zip_with("_words", F.slice("_words", 2, F.size("_words")), lambda a, b: a == b), lambda same: same)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_bullet_lines": lines_like(r"^\s*[-*•‣·]"), "n_cut_lines": lines_like(r"(\.\.\.|…)\s*$"),
        "n_repeat_words": repeated_words(F.col("_words")),
    }
    return found.select(*texts.columns, *(count.cast("long").alias(name) for name, count in counts.items()))


def apply_rules(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every row of ``docs`` with its counts, ``broken_rules`` (names, in the table's order) and ``kept``.

    A null text counts as empty.  Rows are judged one by one, so repeated rows
    and ids get equal verdicts.  Input columns with the name of an added column
    are replaced.
    """
    counted = measured(nested(docs, text=text_col), "text")
    names = [c for c in counted.columns if c not in ("text", ROW)]
    broken = F.array_compact(F.array(*(F.when(rule.broken(), F.lit(rule.name)) for rule in rules)))
    judged = counted.withColumn("broken_rules", broken)
    return unnested(judged, docs.columns, {name: F.col(name) for name in [*names, "broken_rules"]} | {"kept": F.size("broken_rules") == 0})
