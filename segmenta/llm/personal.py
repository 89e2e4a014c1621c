"""Personal data in text: e-mail addresses, IP addresses, card numbers, phone numbers, and identifiers found by context.

Patterns with checks find the plain cases. These seeds then teach cues: words such as "phone:" that
are mostly followed by personal data. Cues and the values that stand behind them form a graph. Each
round scores a cue by the share of its occurrences that lead to personal data, and a value by the
cues that lead to it; accepted values are seeds of the next round. Values of accepted score are
reported wherever they stand as a word.

Everything runs as native column expressions. Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.common import written
from segmenta.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Runs are taken possessively and begun only at their start (or where the last match ended), so that
# long runs of one character take linear time.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: Words that can be identifiers: at least five characters, one of them a digit or an at sign.
_CANDIDATE = r"(?<![^\s])(?=[^\s]{5})(?=[^\s0-9@]*+[0-9@])[^\s]++"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Least number of different seeds behind a cue, the least score of a value, and the rounds of scoring.
CUE_SEEDS, ACCEPT, ROUNDS = 3, 0.6, 3

_OPEN, _CLOSE = "\x01", "\x02"
_SPAN = "array<struct<start:int,end:int,value:string>>"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total, place):
        digit = F.substr(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)


def _spans(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as array of (start, end, value).

    Matches are put between two control characters; splitting there gives every position.
    """
    marked = F.regexp_replace(text, pattern, f"{_OPEN}$0{_CLOSE}")
    none = F.lit(None).cast(_SPAN)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def step(state, part):
        value = F.substring_index(part, _CLOSE, 1)
        end = state["at"] + F.length(value)
        found = F.struct(state["at"].alias("start"), end.alias("end"), value.alias("value"))
        hit = part.contains(_CLOSE)
        return F.struct(
            (state["at"] + F.length(part) - F.when(hit, 1).otherwise(0)).alias("at"),
            F.when(hit, F.array_append(state["found"], found)).otherwise(state["found"]).alias("found"),
        )

    spans = F.aggregate(F.split(marked, _OPEN), start, step, lambda s: s["found"])
    return F.coalesce(F.when(marked.contains(_OPEN), spans), none, F.array().cast(_SPAN))


def _checked(kind: str) -> Column:
    """The valid matches of one kind, tagged with its place in ``KINDS``."""
    place = F.lit(KINDS.index(kind))
    return F.transform(
        F.filter(kind, lambda s: _valid(kind, s["value"])),
        lambda s: F.struct(s["start"].alias("start"), place.alias("kind"), s["end"].alias("end"), s["value"].alias("value")),
    )


def _count(kind: str) -> Column:
    place = KINDS.index(kind)
    return F.size(F.filter("base", lambda s: s["kind"] == place)).cast("long").alias(f"n_{kind}")


def find_base(documents: DataFrame) -> DataFrame:
    """Adds ``base``, the checked matches as array of (start, end, value, kind), and ``others``, further candidates.

    ``plain`` is the text with the two control characters used for marking replaced. Null texts are empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    control = text.contains(_OPEN) | text.contains(_CLOSE)
    rows = documents.withColumn("plain", F.when(control, F.translate(text, _OPEN + _CLOSE, "\x03\x03")).otherwise(text))
    rows = rows.withColumn("numbers", F.col("plain").rlike("[0-9]"))
    may_hold = {
        "email": F.col("plain").contains("@"),
        "ip": F.col("numbers") & F.col("plain").contains("."),
        "card": F.col("numbers"),
        "phone": F.col("numbers") & F.col("plain").contains("+"),
    }
    none = F.array().cast(_SPAN)
    rows = rows.withColumns({k: F.when(may_hold[k], _spans(F.col("plain"), PATTERNS[k])).otherwise(none) for k in KINDS})
    checked = [_checked(k) for k in KINDS]
    rows = rows.withColumn("base", F.array_sort(F.concat(*checked))).drop(*KINDS)
    words = F.when(F.col("numbers") | F.col("plain").contains("@"), _spans(F.col("plain"), _CANDIDATE)).otherwise(none)
    free = F.filter(words, lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (b["end"] > w["start"])))
    return rows.withColumn("others", free).drop("numbers")


def _cue(text: Column, start: Column) -> Column:
    """The word before a position, in lower case; empty at the beginning of a text."""
    before = F.substr(text, F.greatest(start - 47, F.lit(1)), F.least(start, F.lit(48)))
    return F.lower(F.regexp_extract(before, r"([^\s]+)\s*$", 1))


def learn_values(found: DataFrame, documents: DataFrame) -> DataFrame:
    """(value, kind) of identifiers that the cues of the seeds give away.

    ``found`` has ``seeds`` and ``others`` as arrays of (kind, cue, value). A cue's score is the share
    of all its occurrences in ``documents`` that lead to personal data of a kind. Accepted values are
    seeds too: a word before enough of them becomes a cue if its own score is accepted.
    """
    seeds = found.select(F.inline("seeds")).where("cue != ''")
    others = written(found.select(F.inline("others")).where("cue != ''").groupBy("cue", "value").count(), "personal-others")
    hits = seeds.groupBy("kind", "cue").agg(F.count("*").alias("hits"), F.count_distinct("value").alias("seeds"))
    hits = written(hits, "personal-hits")
    # Only words before enough different values can ever become cues.
    most = hits.groupBy("cue").agg(F.max("seeds").alias("seeds"))
    able = others.groupBy("cue").agg(F.count("*").alias("open")).join(most, "cue", "left")
    able = written(able.where(F.col("open") + F.coalesce("seeds", F.lit(0)) >= CUE_SEEDS).select("cue"), "personal-able")
    words = documents.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("cue"))
    totals = written(words.groupBy("cue").agg(F.count("*").alias("total")).join(able, "cue", "left_semi"), "personal-totals")
    edges = written(others.join(able, "cue", "left_semi"), "personal-edges")
    scores = hits.where(F.col("seeds") >= CUE_SEEDS).join(totals, "cue").select("kind", "cue", (F.col("hits") / (F.col("total") + 1)).alias("score"))
    for _ in range(ROUNDS):
        linked = edges.join(scores, "cue")
        values = linked.groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log1p(-F.least("score", F.lit(0.999)))))).alias("score"))
        values = written(values.where(F.col("score") >= ACCEPT), "personal-values")
        gained = edges.join(values, "value").groupBy("kind", "cue").agg(F.sum(F.col("count") * F.col("score")).alias("gained"), F.count("*").alias("learnt"))
        cues = hits.join(gained, ["kind", "cue"], "full").na.fill(0, ["hits", "seeds", "gained", "learnt"]).join(totals, "cue")
        cues = cues.withColumn("score", (F.col("hits") + F.col("gained")) / (F.col("total") + 1))
        induced = (F.col("seeds") + F.col("learnt") >= CUE_SEEDS) & (F.col("score") >= ACCEPT)
        scores = cues.where((F.col("seeds") >= CUE_SEEDS) | induced).select("kind", "cue", "score")
    best = F.max_by("kind", F.struct("score", -F.col("kind")))
    return values.groupBy("value").agg(best.alias("kind"))


def find_personal(documents: DataFrame, whole: bool = False) -> DataFrame:
    """(row, doc_id, base, spans): arrays of (start, kind, end), sorted; ``kind`` is a place in ``KINDS``.

    ``row`` tells apart rows that share an id. ``spans`` holds the base matches and the identifiers
    found by context, which get the kind of the cue that scored best. ``whole`` adds ``document``, the
    row itself, so that nothing has to be joined back by an id.
    """
    carried = ["document"] if whole else []
    found = find_base(documents.select("doc_id", "text", *[F.struct("*").alias(c) for c in carried]))
    tagged = lambda col, kind: F.transform(
        col,
        lambda s: F.struct(s["start"].alias("start"), kind(s).alias("kind"), s["end"].alias("end"), _cue(F.col("plain"), s["start"]).alias("cue"), s["value"].alias("value")),
    )
    found = written(
        found.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", *carried,
            tagged("base", lambda s: s["kind"]).alias("seeds"), tagged("others", lambda s: F.lit(None).cast("int")).alias("others"),
        ),
        "personal-found",
    )
    values = learn_values(found.select("seeds", "others"), documents)
    new = (
        found.select("row", F.inline("others")).drop("kind").join(values, "value")
        .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("new"))
    )
    bare = F.transform("seeds", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    base = found.select("row", "doc_id", *carried, bare.alias("base"))
    return base.join(new, "row", "left").select(
        "row", "doc_id", *carried, "base", F.array_sort(F.concat("base", F.coalesce("new", F.array().cast("array<struct<start:int,kind:int,end:int>>")))).alias("spans")
    )


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where personal data stands in every document: counts and a digest of the plain cases, and all spans."""
    rows = find_personal(read_table(spark, base_dir, "documents"))
    return rows.select("doc_id", *map(_count, KINDS), F.sha2(spans_text("base"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    name = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state, span):
        apart = span["start"] >= state["at"]
        between = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["parts"], F.array(between, F.get(name, span["kind"])))).otherwise(state["parts"]).alias("parts"),
        )

    return F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1, F.length(text))))


def masked(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind, such as ``<email>``; same columns.

    Ids may repeat or be null. Texts without personal data, null ones among them, stay as they are.
    """
    text = F.col("document.text")
    hidden = F.when(F.size("spans") > 0, _masked(text, F.col("spans"))).otherwise(text)
    return find_personal(documents, whole=True).select(
        *[(hidden if c == "text" else F.col("document").getField(c)).alias(c) for c in documents.columns]
    )
