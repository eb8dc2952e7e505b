"""Personal data in texts: pattern matches, and identifiers that stand in the same contexts as these.

Mail and IP addresses, payment card and phone numbers are found by pattern and checked (``KINDS``).  They are also the
seeds of a bootstrapped search: the two words before a seed are a lexical pattern, and patterns and the identifiers they
precede form a graph.  Scores pass back and forth: a pattern is as good as the share of its identifiers that are known
to be of one kind, an identifier as good as its patterns.  Identifiers unlike any pattern match are reported where a
pattern of high confidence precedes them.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.components import stored

NAME = "[A-Za-z0-9._%+-]"
#: What each kind looks like, in the order of reports.  Possessive quantifiers keep long texts from exhausting the stack.
KINDS = {
    "email": rf"(?:(?<!{NAME})|\G){NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Anything that may be an identifier: a word with an at sign, or digits with the usual separators.
IDENTIFIER = r"(?<!\S)[^\s@]++@[^\s@]++|\+?\(?[0-9][0-9() .-]{5,}[0-9]"
ROUNDS = 3
MIN_CONFIDENCE = 0.9
MIN_SEEDS = 5
#: Positions are summed up in pieces of this many matches.
PIECE = 256


def running_sums(values: Column, start: Column) -> Column:
    """``start`` plus the sums of the first 1, 2, ... of a short array's numbers; every step copies what it has so far."""
    nothing = F.struct(start.alias("at"), F.array().cast("array<int>").alias("sums"))
    return F.aggregate(values, nothing, lambda s, x: F.struct((s["at"] + x).alias("at"), F.array_append(s["sums"], s["at"] + x).alias("sums")), lambda s: s["sums"])


def _cut(column: str) -> Callable[[Column], Column]:
    return lambda k: F.slice(column, k, PIECE)


def with_spans(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``rows`` with one column per pattern: its matches in ``text`` from left to right, as start, end (code points, end exclusive),
    value and gap, the text since the last match.

    Each text is searched once per pattern: matches, gaps and ends are columns of their own before they are put together, and
    no function that runs per match refers to a whole column.
    """
    others = rows.columns
    cut = rows.select(*others, *[c for name, p in patterns.items() for c in (
        F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{name} values"), F.split("text", p, -1).alias(f"{name} gaps"))])

    def length(gap: Column, value: Column) -> Column:
        return F.length(gap) + F.coalesce(F.length(value), F.lit(0))

    def ends(pieces: str) -> Column:
        totals = F.transform(pieces, lambda p: F.aggregate(p, F.lit(0), lambda a, x: a + x))
        before = F.slice(F.concat(F.array(F.lit(0)), running_sums(totals, F.lit(0))), 1, F.size(pieces))
        return F.flatten(F.zip_with(pieces, before, running_sums))

    measured = cut.select("*", *[F.zip_with(f"{n} gaps", f"{n} values", length).alias(f"{n} lengths") for n in patterns])
    pieces = measured.select("*", *[F.transform(F.sequence(F.lit(1), F.size(f"{n} lengths"), F.lit(PIECE)), _cut(f"{n} lengths"))
                                    .alias(f"{n} pieces") for n in patterns])
    ended = pieces.select("*", *[ends(f"{n} pieces").alias(f"{n} ends") for n in patterns])

    def span(end: Column, found: Column) -> Column:
        return F.struct((end - F.length(found["value"])).alias("start"), end.alias("end"), found["value"].alias("value"), found["gap"].alias("gap"))

    def matches(name: str) -> Column:
        found = F.zip_with(f"{name} values", f"{name} gaps", lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
        return F.filter(F.zip_with(f"{name} ends", found, span), lambda s: s["value"].isNotNull()).alias(name)  # the last gap has no match

    return ended.select(*others, *[matches(name) for name in patterns])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the last digit checks the others: every second digit from the right counts double, less 9 beyond 9."""
    places = F.transform(F.split(F.reverse(number), ""), lambda d, k: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + k % 2))
    return F.aggregate(places, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return (F.length(digits(value)) <= 19) & passes_luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    return F.lit(True)


def valid_spans(kind: str) -> Column:
    """Start and end of the valid matches in the column ``kind``."""
    good = F.filter(kind, lambda s: valid(kind, s["value"]))
    return F.transform(good, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def context(gap: Column, place: Column) -> Column:
    """The two words before an identifier, in lower case, or one and a mark; null without any word since the last identifier."""
    words = F.reverse(F.regexp_extract(F.reverse(gap), r"^\s*+(\S++(?:\s++\S++)?+)", 1))  # from the end, so that long gaps cost nothing
    told = F.regexp_replace(F.lower(words), r"\s+", " ")
    mark = F.when(place == 0, F.lit("^ ")).otherwise(F.lit("@ "))
    return F.when(told.contains(" "), told).when(told != "", F.concat(mark, told))


def kind_of(value: Column) -> Column:
    """The kind of a valid identifier within ``value``; null if there is none."""
    def holds(kind: str) -> Column:
        return F.exists(F.regexp_extract_all(value, F.lit(KINDS[kind]), F.lit(0)), lambda v: valid(kind, v))

    return F.coalesce(*[F.when(holds(kind), F.lit(kind)) for kind in KINDS])


def pattern_scores(graph: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Confidence and number of seeds of every (pattern, kind), from the distinct rows (pattern, value, kind or null)."""
    seeds = graph.where("kind is not null").groupBy("value", "kind").agg(F.lit(1.0).alias("score"))
    sizes = graph.groupBy("pattern").agg(F.countDistinct("value").alias("values"))
    edges, known = graph.select("pattern", "value").distinct(), seeds
    for k in range(rounds):
        mass = edges.join(known, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("mass"), F.sum((F.col("score") == 1).cast("int")).alias("seeds"))
        scores = mass.join(sizes, "pattern").select("pattern", "kind", "seeds", (F.col("mass") / F.col("values")).alias("confidence"))
        if k + 1 < rounds:
            guessed = edges.join(seeds.select("value"), "value", "left_anti").join(scores.where(F.col("seeds") > 1), "pattern")
            known = stored(seeds.unionByName(guessed.groupBy("value", "kind").agg((0.99 * F.avg("confidence")).alias("score"))))
    return scores


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_confidence: float = MIN_CONFIDENCE,
                       min_seeds: int = MIN_SEEDS) -> DataFrame:
    """Per row of ``docs``: doc_id, one array of spans (start, end) per kind, and ``more`` with what contexts revealed.

    ``more`` holds (kind, start, end) of identifiers that match no pattern.  Null texts are empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    raw = with_spans(rows.withColumn("key", F.xxhash64("doc_id", "text")), {"seen": IDENTIFIER, **KINDS})
    told = F.transform("seen", lambda s, k: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.sha2(s["value"], 256).alias("value"),
                                                     context(s["gap"], k).alias("pattern"), kind_of(s["value"]).alias("kind")))
    found = stored(raw.select("doc_id", "key", *[valid_spans(kind).alias(kind) for kind in KINDS], told.alias("seen")))
    mentions = found.select("key", F.inline("seen")).where("pattern is not null")
    good = pattern_scores(mentions.select("pattern", "value", "kind").distinct()).where((F.col("confidence") >= min_confidence) & (F.col("seeds") >= min_seeds))
    best = good.groupBy("pattern").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
    more = mentions.where("kind is null").drop("kind").join(best, "pattern").groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("more"))
    return found.join(more, "key", "left").select("doc_id", *KINDS, F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("more"))


def span_list(found: list[Column]) -> Column:
    """Arrays of (kind, start, end), one per kind, as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(F.flatten(F.array(*found)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def by_kind(kind: str, with_more: bool) -> Column:
    """The spans of one kind in order of their start, with or without those that contexts revealed."""
    own = F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return F.array_sort(F.concat(own, F.filter("more", lambda s: s["kind"] == kind))) if with_more else own
