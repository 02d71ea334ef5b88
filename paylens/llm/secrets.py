"""Credentials in texts, by known shapes and by the entropy of random-looking strings.

All of it is column expressions. Known shapes are assignments (``token = ...``), access
keys (``AKIA...``) and hexadecimal runs. Besides, each run of key characters with a letter
is a candidate: a window slides over it, the counts of its characters are updated by the
one that enters and the one that leaves, and the Shannon entropy follows from these counts.
A candidate is reported, unless the allow-list covers it, where its highest entropy reaches

* ``CLASS_BITS`` in a window of ``WINDOW`` characters, if it mixes letters and digits, or
* ``KEY_BITS`` in a window of ``KEY_WINDOW`` characters that does not read like words.
  Nearly all random strings reach these lower bounds, but so do long words, which
  are told by their pairs of neighbouring letters.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import tables

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<start:int,end:int,text:string>>"
LOT = 128

WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Bits a character that random strings of each class reach within a window and words do not.
CLASS_BITS = ((r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.7), (r"", 3.9))

KEY_WINDOW = 16
#: Bits a character that 99.5 % of random strings of KEY_WINDOW characters of each class reach.
KEY_BITS = ((r"^([0-9a-f]+|[0-9A-F]+)$", 2.6), (r"^([a-z]+|[A-Z]+)$", 2.9), (r"^([a-z0-9]+|[A-Z0-9]+)$", 3.0), (r"^[A-Za-z]+$", 3.2), (r"", 3.3))
#: The most frequent pairs of letters in English, German, French and Spanish: four in five pairs of their words, one in five of random letters.
WORD_PAIRS = (
    "ab ac ad ag ai al am an ar as at au be bi bl bu ca ce ch ci co ct da de di do ea ec ed ei el em en er es et ex fi fo ge ha he hi ho "
    "ht ia ib ic id ie if ig il im in io ir is it la le li ll lo ma me mi mo mp na nc nd ne ng ni no ns nt oc od of ol om on op or os ot "
    "ou pa pe pl po pr pu ra re ri rm ro rr rs rt sa sc se sh si so ss st su ta te th ti to tr ts ue ul um un ur us ut va ve wa wi"
)
#: So many of the pairs in a window may be WORD_PAIRS or touch a sign between words.
MOST_WORD_PAIRS = 6

#: Words with a number behind them.
NUMBERED_WORDS = r"^[A-Za-z]+(?:[-_/=][A-Za-z]+)*+[-_/=]?[0-9]{1,4}$"
#: Public identifiers and placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|sample|placeholder|changeme|dummy",
)


def running(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """The arrays that ``step`` makes of what is carried along and each item, joined; ``kind`` is their
    type. ``step`` also gives what to carry on. Lots of items are joined first, so that long lists take time in proportion."""
    empty = F.array().cast(kind)

    def within(state: Column, item: Column) -> Column:
        carried, made = step(state["carried"], item)
        return F.struct(carried.alias("carried"), F.concat(state["made"], made).alias("made"))

    def over(state: Column, lot: Column) -> Column:
        first = F.struct(state["carried"].alias("carried"), empty.alias("made"))
        return F.aggregate(lot, first, within, lambda own: F.struct(own["carried"].alias("carried"), F.array_append(state["lots"], own["made"]).alias("lots")))

    def in_lots(whole: Column) -> Column:
        lots = F.transform(F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / LOT).cast("int")), lambda i: F.slice(whole, i * LOT + 1, LOT))
        return F.aggregate(lots, F.struct(start.alias("carried"), F.array().cast(f"array<{kind}>").alias("lots")), over, lambda state: F.flatten(state["lots"]))

    # An array of one binds the items, which are otherwise computed again for each lot.
    return F.when(F.size(items) > 0, F.get(F.transform(F.array(items), in_lots), 0)).otherwise(empty)


def matches(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, text>>`` of the leftmost matches that do not overlap,
    in code points: the text between them and their own lengths add up to their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def place(end: Column, pair: Column) -> tuple[Column, Column]:
        start = end + F.length(pair["gap"])
        return start + F.length(pair["text"]), F.array(F.struct(start.alias("start"), (start + F.length(pair["text"])).alias("end"), pair["text"].alias("text")))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, own: F.struct(gap.alias("gap"), own.alias("text")))
    return F.when(text.rlike(pattern), running(pairs, F.lit(0), place, SPANS)).otherwise(F.array().cast(SPANS))


def highest_entropy(text: Column, window: int = WINDOW, most_word_pairs: int | None = None, enough: Column | float = math.inf) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` neighbouring characters of ALPHABET;
    windows with more than ``most_word_pairs`` pairs as in words do not count. Once ``enough`` is reached, the rest is skipped."""
    # Counts of up to 31 take 5 bits, so twelve characters of the alphabet share a number.
    weights = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    places = F.array(*[F.struct(F.lit(i // 12).alias("cell"), F.lit(5 * (i % 12)).alias("shift"), F.lit(1 << 5 * (i % 12)).cast("long").alias("one")) for i in range(len(ALPHABET))])
    cells = F.array_repeat(F.lit(0).cast("long"), -(-len(ALPHABET) // 12))
    start = F.struct(cells.alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("pairs"), F.lit(0).alias("seen"), F.lit(0.0).alias("best"), (enough if isinstance(enough, Column) else F.lit(enough)).alias("enough"))
    # The text is cut into characters once; what leaves a window is the same list, further on.
    signs = F.split(text, "")
    codes = F.transform(signs, lambda c: F.element_at(places, F.instr(F.lit(ALPHABET), c)))

    def later(values: Column, places: int, filler: Column) -> Column:
        return F.slice(F.concat(F.array_repeat(filler, places), values), 1, F.size(values))

    def count(state: Column, code: Column) -> Column:
        return F.call_function("shiftright", F.get(state["counts"], code["cell"]), code["shift"]).bitwiseAND(F.lit(31)).cast("int")

    def rise(count: Column) -> Column:
        return F.element_at(weights, count + 2) - F.element_at(weights, count + 1)

    def word_pair(first: Column, second: Column) -> Column:
        return F.coalesce(F.lower(F.concat(first, second)).isin(WORD_PAIRS.split()) | first.isin(*"+/_=-") | second.isin(*"+/_=-"), F.lit(False)).cast("int")

    columns = [codes, later(codes, window, F.lit(None))]
    if most_word_pairs is not None:
        pairs = F.zip_with(signs, F.slice(signs, 2, F.length(text)), word_pair)
        columns += [later(pairs, 1, F.lit(0)), later(pairs, window, F.lit(0))]

    def slide(state: Column, step: Column) -> Column:
        enters, leaves, seen = step["0"], step["1"], state["seen"] + 1
        counts = F.transform(state["counts"], lambda n, i: n + F.when(i == enters["cell"], enters["one"]).otherwise(0) - F.when(i == leaves["cell"], leaves["one"]).otherwise(0))
        change = rise(count(state, enters)) - F.when(leaves.isNotNull(), rise(count(state, leaves) - 1)).otherwise(0.0)
        total, pairs, counted = state["sum"] + F.when(enters["one"].eqNullSafe(leaves["one"]) & (enters["cell"] == leaves["cell"]), 0.0).otherwise(change), state["pairs"], seen >= window
        if most_word_pairs is not None:
            pairs = pairs + step["2"] - step["3"]
            counted &= pairs <= most_word_pairs
        entropy = F.when(counted, math.log2(window) - total / window).otherwise(0.0)
        moved = F.struct(counts.alias("counts"), total.alias("sum"), pairs.alias("pairs"), seen.alias("seen"), F.greatest(state["best"], entropy).alias("best"), state["enough"].alias("enough"))
        return F.when(state["best"] >= state["enough"], state).otherwise(moved)

    return F.aggregate(F.arrays_zip(*columns), start, slide, lambda state: state["best"])


def outside(candidates: Column, known: list[Column]) -> Column:
    """The ``candidates`` that do not lie within one of the ``known`` spans."""

    def ranked(found: Column, late: bool) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(late).alias("late"), m["end"].alias("end"), m["text"].alias("text")))

    def sift(reach: Column, m: Column) -> tuple[Column, Column]:
        free = m["late"] & (m["end"] > reach)
        return F.when(m["late"], reach).otherwise(F.greatest(reach, m["end"])), F.when(free, F.array(F.struct(m["start"], m["end"], m["text"]))).otherwise(F.array().cast(SPANS))

    return running(F.array_sort(F.concat(*[ranked(k, False) for k in known], ranked(candidates, True))), F.lit(0), sift, SPANS)


def _needed_bits(text: Column, classes: tuple[tuple[str, float], ...]) -> Column:
    bits = F.lit(classes[-1][1])
    for pattern, value in reversed(classes[:-1]):
        bits = F.when(text.rlike(pattern), value).otherwise(bits)
    return bits


def _listed(spans: list[tuple[int, Column]]) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""

    def ranked(found: Column, kind: int) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    rows = [ranked(found, kind) for kind, found in spans]
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(F.concat(*rows)), lambda m: F.concat_ws(":", F.element_at(names, m["kind"] + 1), m["start"], m["end"])), ",")


def secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, n_entropy, base_sha256, spans`` for each row of ``docs``.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive; ``base_sha256`` is the
    hash of this list without the entropy spans. Null and empty texts have none. An
    entropy span is left out where it lies within one of a known shape.
    ``allowed`` holds patterns of harmless candidates; known shapes are always reported.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    long_value = F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["text"], ASSIGN, 1)) >= 12)
    found = docs.select("doc_id", long_value.alias("assign"), matches(text, ACCESS).alias("access"), matches(text, HEX).alias("hex"), matches(text, CANDIDATE).alias("entropy"))
    base = [(k, F.col(name)) for k, name in enumerate(KINDS[:3])]

    def random_looking(m: Column) -> Column:
        harmless = F.lit(False)
        for pattern in allowed:
            harmless |= m["text"].rlike(pattern)
        bits, key_bits = _needed_bits(m["text"], CLASS_BITS), _needed_bits(m["text"], KEY_BITS)
        mixed = m["text"].rlike("[0-9]") & ~m["text"].rlike(NUMBERED_WORDS) & (highest_entropy(m["text"], enough=bits) >= bits)
        return ~harmless & (mixed | (highest_entropy(m["text"], KEY_WINDOW, MOST_WORD_PAIRS, key_bits) >= key_bits))

    found = found.withColumn("entropy", F.when(F.size("entropy") > 0, F.filter(outside(F.col("entropy"), [c for _, c in base]), random_looking)).otherwise(F.col("entropy")))
    counts = [F.size(name).cast("long").alias(f"n_{name}") for name in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed([*base, (3, F.col("entropy"))]).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets(tables.read(spark, data_dir, "documents"))
