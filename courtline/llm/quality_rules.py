"""Quality rules compiled into one projection.

A table of thresholds bounds ratios of simple measures of a text: lengths,
symbols, stop words and lines.  ``judge_quality`` turns the table into a single
``select`` of built-in functions; no row moves and no user function runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW = 5
# Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was with as be by on are or an this at from not have "
    "der die und das von den mit sich des auf für ist im dem nicht ein eine als auch zu "
    "le la les et des en du une que est pour dans qui par plus pas au sur se un "
    "el los las y con una su al lo como más pero sus del por para es"
).split()
_CASES = sorted({case for word in STOP_WORDS for case in (word, word.capitalize(), word.upper())})


@dataclass(frozen=True)
class Rule:
    """``measure`` divided by ``per`` must lie between ``least`` and ``most``; a ratio over nothing passes."""

    name: str
    measure: str
    per: str | None
    least: float | None = None
    most: float | None = None


RULES = [
    Rule("word length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop words", "n_stop_words", "n_words", least=0.04),
    Rule("words with letters", "n_letter_words", "n_words", least=0.5),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("bullet lines", "n_bullet_lines", "n_lines", most=0.9),
    Rule("cut lines", "n_cut_lines", "n_lines", most=0.3),
]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count(items: Column, test: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, test)).cast("long")


def _covered(starts: Column) -> Column:
    """Words covered by windows at these ascending positions."""
    new = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
    return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window found twice or more; windows are compared by 64-bit hashes."""
    def among(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        keys = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

        def repeated(keys: Column) -> Column:
            placed = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))

            def starts(placed: Column) -> Column:
                same = F.filter(placed, lambda x, i: F.coalesce(F.get(placed, i - 1)["key"] == x["key"], F.lit(False))
                                | F.coalesce(F.get(placed, i + 1)["key"] == x["key"], F.lit(False)))
                return F.sort_array(F.transform(same, lambda x: x["at"]))

            return F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.lit(0).cast("long")).otherwise(
                _with(placed, lambda p: _with(starts(p), _covered)))

        return F.when(last < 1, F.lit(0).cast("long")).otherwise(_with(keys, repeated))

    return _with(F.transform(words, lambda w: F.xxhash64(w)), among)


def measures(text: Column) -> Column:
    """A struct of counts of one text, all long; a null text counts as empty.

    ``n_words`` (runs without white space), ``word_chars``, ``n_symbols``,
    ``n_stop_words``, ``n_letter_words``, ``n_repeat_words`` (words in runs of
    five that occur twice or more), ``n_lines`` (those with a word),
    ``n_dup_lines`` (equal to an earlier one), ``n_bullet_lines`` and
    ``n_cut_lines`` (ending in dots of omission).
    """
    text = F.coalesce(text, F.lit(""))
    full = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def over(words: Column) -> list[Column]:
        return [F.size(words).cast("long").alias("n_words"),
                F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                _count(words, lambda w: w.isin(_CASES)).alias("n_stop_words"),
                _count(words, lambda w: w.rlike(r"\p{L}")).alias("n_letter_words"),
                _repeated_words(words).alias("n_repeat_words")]

    def of(lines: Column) -> list[Column]:
        return [F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                _count(lines, lambda x: x.rlike(r"^\s*[-*•‣]")).alias("n_bullet_lines"),
                _count(lines, lambda x: x.rlike(r"(\.\.\.|…)\s*$")).alias("n_cut_lines")]

    return F.struct(
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        _with(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(*over(words))).alias("words"),
        _with(full, lambda lines: F.struct(*of(lines))).alias("lines"))


PLACE = {"n_symbols": "n_symbols",
         **{c: f"words.{c}" for c in ("n_words", "word_chars", "n_stop_words", "n_letter_words", "n_repeat_words")},
         **{c: f"lines.{c}" for c in ("n_lines", "n_dup_lines", "n_bullet_lines", "n_cut_lines")}}


def _holds(rule: Rule, found: Column) -> Column:
    """Whether the rule holds, without a division."""
    value = found[rule.measure].cast("double")
    base = found[rule.per] if rule.per else F.lit(1)
    return ((value >= (rule.least or 0) * base) if rule.least is not None else F.lit(True)) & (
        (value <= rule.most * base) if rule.most is not None else F.lit(True))


def judge_quality(docs: DataFrame, keep: list[str], text: str = "text", rules: list[Rule] = RULES, min_words: int = 10,
                  max_repeated: int = 20) -> DataFrame:
    """Measures and verdict of every whole text.

    Returns ``doc`` (a struct of the ``keep`` columns, so that no name can
    clash), ``found`` (the measures), ``base_failed`` (fewer than ``min_words``
    words, or more than ``max_repeated`` percent of them in repeated runs),
    ``broken`` (names of the broken rules, in the order of the table) and
    ``kept``.  Null and empty texts have no words and fail.  Every input row
    gives one row, repeated rows too.
    """
    def verdict(raw: Column) -> Column:
        found = F.struct(*[_field(raw, path).alias(name) for name, path in PLACE.items()])
        return _with(found, lambda x: F.struct(
            x.alias("found"),
            ((x["n_words"] < min_words) | (100 * x["n_repeat_words"] > max_repeated * x["n_words"])).alias("base_failed"),
            F.array_compact(F.array(*[F.when(~_holds(r, x), F.lit(r.name)) for r in rules]).cast("array<string>")).alias("broken")))

    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"),
                         _with(measures(F.col(f"`{text}`").cast("string")), verdict).alias("judged"))
    return judged.select("doc", "judged.*", (~F.col("judged.base_failed") & (F.size("judged.broken") == 0)).alias("kept"))


def _field(value: Column, path: str) -> Column:
    for name in path.split("."):
        value = value[name]
    return value
