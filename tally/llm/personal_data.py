"""Personal data in text: identifiers by their form, then more by their context.

E-mail addresses, IP addresses, payment cards and phone numbers are first found
by strict patterns. They are the seeds of a bootstrap:

1. the words around known identifiers are lexical patterns ("reach me at _", "call _ or");
2. each pattern is scored by the share of known identifiers among everything that
   looks like an identifier in its place;
3. identifier-like strings that fail the strict forms take the score of their best
   pattern. In the next round those with a high score are known identifiers, which
   bring patterns of their own, and the others count by their score;
4. what scores high enough at the end is added as spans of the pattern's kind.

All of it is DataFrame work. Texts are read once; from then on only the mentions
and their context words are moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.store import written

KINDS = ("email", "ip", "card", "phone")
# Repeats are possessive and start at a run's first character, so a long run of
# letters or digits is scanned once; the matches are those of the plain patterns
#   [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   [0-9]([\x20-]?[0-9])+
#   \+[0-9][\x20().0-9-]+[0-9]
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+"}
#: Anything that may be an identifier of some kind.
LOOSE = r"(?<![^\s@])[^\s@]++@[^\s@]++|(?<![0-9])\(?[0-9](?:[\x20().:-]{0,2}[0-9]){6,}+"
ROUNDS = 3
#: A pattern needs this many different known identifiers, and a new identifier this score.
MIN_SUPPORT = 3
MIN_SCORE = 0.7
#: Characters on either side in which context words are looked for.
CONTEXT_CHARS = 48
#: Matches that are put in place at a time.
RUN = 256

_MENTION = "struct<start:bigint,kind:int,stop:bigint,value:string,before:string,after:string>"


def _mentions(text: Column, pattern: str, kind: int, needs: str) -> Column:
    """Leftmost non-overlapping matches with code-point offsets and the text beside them.

    ``needs`` is a character class of which every match holds a character; texts
    without one are not searched.
    """
    # The gaps between matches give the offsets: split and extract_all match alike.
    # An array that grows is copied at every step, so offsets are summed over short runs
    # of matches first and then over the runs.
    found = F.struct(
        F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits")
    )

    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["gap"])
        stop = start + F.length(x["hit"])
        mention = F.struct(
            start.cast("long").alias("start"),
            F.lit(kind).alias("kind"),
            stop.cast("long").alias("stop"),
            x["hit"].alias("value"),
            F.right(x["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(x["next"], F.lit(CONTEXT_CHARS)).alias("after"),
        )
        return F.struct(stop.cast("long").alias("at"), F.concat(seen["out"], F.array(mention)).alias("out"))

    def run_of(x: Column, first: Column) -> Column:
        n = F.least(F.lit(RUN), F.size(x["hits"]) - first + 1)
        rows = F.arrays_zip(
            F.slice(x["gaps"], first, n).alias("gap"),
            F.slice(x["hits"], first, n).alias("hit"),
            F.slice(x["gaps"], first + 1, n).alias("next"),
        )
        start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("out"))
        return F.aggregate(rows, start, step)

    def runs(x: Column) -> Column:
        last = F.greatest(F.size(x["hits"]), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last, F.lit(RUN)), lambda first: run_of(x, first))

    def join(seen: Column, run: Column) -> Column:
        moved = F.struct(seen["at"].alias("by"), run["out"].alias("out"))
        return F.struct((seen["at"] + run["at"]).alias("at"), F.concat(seen["runs"], F.array(moved)).alias("runs"))

    def shifted(run: Column) -> Column:
        def shift(m: Column) -> Column:
            return m.withField("start", m["start"] + run["by"]).withField("stop", m["stop"] + run["by"])

        return F.transform(run["out"], shift)

    def placed(x: Column) -> Column:
        no_runs = F.array().cast(f"array<struct<by:bigint,out:array<{_MENTION}>>>")
        start = F.struct(F.lit(0).cast("long").alias("at"), no_runs.alias("runs"))
        return F.aggregate(runs(x), start, join, lambda s: F.flatten(F.transform(s["runs"], shifted)))

    none = F.array().cast(f"array<{_MENTION}>")
    return F.when(text.rlike(needs), F.transform(F.array(found), placed)[0]).otherwise(none)


def _meets(x: Column, spans: Column) -> Column:
    """Whether ``x`` overlaps one of ``spans``, which are in order and apart from each other."""

    # Halving finds how many spans start before x ends; only the last of them can reach into x.
    def halve(seen: Column, _: Column) -> Column:
        middle = F.floor((seen["low"] + seen["high"]) / 2).cast("int")
        before = (seen["low"] < seen["high"]) & (F.get(spans, middle)["start"] < x["stop"])
        return F.struct(
            F.when(before, middle + 1).otherwise(seen["low"]).alias("low"),
            F.when(before, seen["high"]).otherwise(middle).alias("high"),
        )

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(spans) + 1)).cast("int"))
    start = F.struct(F.lit(0).alias("low"), F.size(spans).alias("high"))
    last = F.aggregate(steps, start, halve, lambda s: F.when(s["low"] > 0, F.get(spans, s["low"] - 1)["stop"]))
    return (F.size(spans) > 0) & F.coalesce(last > x["start"], F.lit(False))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(m: Column, kind: str) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        # parts of more than three digits count by their value, leading zeros aside
        return F.forall(F.split(m["value"], r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "phone":
        return F.length(_digits(m["value"])).between(10, 15)
    return F.when(F.length(_digits(m["value"])).between(14, 19), _luhn(_digits(m["value"]))).otherwise(False)


def _strict(text: Column, kind: int) -> Column:
    name = KINDS[kind]
    return F.filter(_mentions(text, FORMS[name], kind, NEEDS[name]), lambda m: _valid(m, name))


def _fits(value: Column, kind: Column) -> Column:
    """Whether an identifier-like string may belong to a kind at all."""
    n, at = F.length(_digits(value)), value.contains("@")
    return (
        F.when(kind == 0, at)
        .when(kind == 1, ~at & value.rlike(r"^[0-9]+(?:[.:][0-9]+){3,}+$"))
        .when(kind == 2, ~at & n.between(12, 19))
        .otherwise(~at & n.between(7, 15))
    )


def _contexts(m: Column) -> Column:
    """The lexical patterns a mention stands in: two words before it, and one on either side."""
    left = F.regexp_extract(F.lower(m["before"]), r"(\S+)\s*$", 1)
    left2 = F.regexp_extract(F.lower(m["before"]), r"(\S+\s+\S+)\s*$", 1)
    right = F.regexp_extract(F.lower(m["after"]), r"^\s*(\S+)", 1)
    both = [
        F.when(left2 != "", F.concat(F.regexp_replace(left2, r"\s+", " "), F.lit(" _"))),
        F.when((left != "") & (right != ""), F.concat(left, F.lit(" _ "), right)),
    ]
    return F.array_compact(F.array(*both))


def _bootstrap(edges: DataFrame) -> DataFrame:
    """``(value, kind, score)`` of strings that high-confidence patterns identify.

    ``edges`` holds ``(pattern, value, kind)``; kind is null where unknown.
    """
    edges = written(edges, "identifier-contexts")
    everything = edges.groupBy("pattern").agg(F.count_distinct("value").alias("values"))
    everything = written(everything.where(F.col("values") >= MIN_SUPPORT), "identifier-patterns")
    seeds = edges.where("kind is not null").select("pattern", "kind", F.lit(1.0).alias("score"))
    unknown = edges.where("kind is null").select("pattern", "value")
    known = seeds
    for _ in range(ROUNDS):
        firm = F.col("score") >= MIN_SCORE
        patterns = (
            known.groupBy("pattern", "kind")
            .agg(F.count_if(firm).alias("support"), F.sum(F.when(firm, 1.0).otherwise(F.col("score"))).alias("gain"))
            .where(F.col("support") >= MIN_SUPPORT)
            .join(everything, "pattern")
            .select("pattern", "kind", (F.col("gain") / (F.col("values") + 1)).alias("confidence"))
        )
        scores = unknown.join(patterns, "pattern").where(_fits(F.col("value"), F.col("kind")))
        scores = written(scores.groupBy("value", "kind").agg(F.max("confidence").alias("score")), "identifier-scores")
        known = seeds.unionByName(unknown.join(scores, "value").select("pattern", "kind", "score"))
    best = scores.where(F.col("score") >= MIN_SCORE).groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
    return best.select("value", "best.kind", "best.score")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, base, found)``: arrays of ``(start, kind, stop)``, one row per input row.

    ``base`` holds the spans of the strict forms, ``found`` those added by
    context; a found span never overlaps a base one. ``kind`` is an index into
    ``KINDS``; offsets count code points and ``stop`` is exclusive. Spans are in
    order of start, then kind. A null or empty text has none. Rows that repeat an
    id are handled each on its own. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        *[_strict(text, i).alias(kind) for i, kind in enumerate(KINDS)],
        _mentions(text, LOOSE, -1, "[0-9@]").alias("loose"),
    )
    rows = written(rows, "identifier-mentions")
    apart = F.col("loose")
    for kind in KINDS:
        apart = F.filter(apart, lambda x: ~_meets(x, F.col(kind)))
    known = rows.select(F.explode(F.concat(*KINDS)).alias("m")).select(F.col("m"), F.col("m.kind").alias("kind"))
    loose = rows.select("row", F.explode(apart).alias("m"))
    edges = (
        known.unionByName(loose.select("m", F.lit(None).cast("int").alias("kind")))
        .select(F.explode(_contexts(F.col("m"))).alias("pattern"), F.lower("m.value").alias("value"), "kind")
        .distinct()
    )
    found = (
        loose.withColumn("value", F.lower("m.value"))
        .join(_bootstrap(edges), "value")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("m.start", "kind", "m.stop"))).alias("found"))
    )
    bare = F.transform(
        F.concat(*KINDS), lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["stop"].alias("stop"))
    )
    none = F.array().cast("array<struct<start:bigint,kind:int,stop:bigint>>")
    return rows.join(found, "row", "left").select(
        F.col("id").alias(id_col), F.array_sort(bare).alias("base"), F.coalesce("found", none).alias("found")
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ","
    )
