"""Mixing sources to target weights without sorting the documents.

Every source gets a word budget. Whole copies of a source come first; what is left of the budget
is filled with documents below a threshold on a hash of their id. The threshold comes from
histograms: words are summed by hash bucket, the bucket in which the budget runs out is cut into
finer buckets, and so on. Only that boundary bucket is looked at again. Documents of similar size
have a threshold of their own, so the sample keeps the source's mix of sizes. The few documents on the
thresholds and those next to them are then taken largest first as far as they fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.llm.common import schema_with, text_rows, written
from segmenta.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)

#: Words of the mix as a share of all words, and the most copies of a document.
SHARE, MOST_COPIES = 1.5, 2

#: Bits of the hash by which each refinement cuts the boundary bucket, and the number of refinements.
BITS, LEVELS = 10, 3


def word_counts(documents: DataFrame, *kept: str) -> DataFrame:
    """(doc_id, source, *kept, size): the number of words of each whole text; null texts have none."""
    names = ["doc_id", "source", *kept]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_rows(batches):
            sizes = pa.array([len(t.split()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*map(part.column, names), sizes], [*names, "size"])

    rows = documents.select(*dict.fromkeys([*names, "text"]))
    return rows.mapInArrow(count, schema_with(rows.select(names), "size bigint"))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): the words that the mix should take from each source.

    Targets are in proportion to the weights, but at most ``most`` times the source; the excess goes
    to the other sources by weight. Sources fill up in the order of size by weight, so running sums
    over that order give the level at which the rest is shared out. Needs ``share <= most``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    full = F.col("source_size") * float(most)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= full, F.col("level"))).over(everything)
    return (
        sources.withColumn("level", level)
        .withColumn("open_level", open_level)
        .select("source", "source_size", F.least(full, F.coalesce(F.col("open_level") * F.col("weight"), full)).alias("target"))
    )


def _bucket(level: int):
    """Bucket of a row at one level of refinement."""
    return F.shiftrightunsigned("place", BITS * (LEVELS - 1 - level)).bitwiseAND((1 << BITS) - 1)


def choose_copies(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``sized`` with source_size, target and ``copies``, the number of times each document is taken.

    The result depends on ids and sizes only, so reruns agree. Rows with the same id and source are
    taken together. Documents without words weigh nothing and stay once.
    """
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    base = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    rows = sized.withColumns({
        "place": F.xxhash64("doc_id", F.lit("mix")).bitwiseAND((1 << BITS * LEVELS) - 1),
        "band": F.length(F.bin("size")),
    })
    goals = written(
        targets.withColumn("base", base).withColumn("rest", F.col("target") - F.col("base") * F.col("source_size")), "mix-targets"
    )
    rates = goals.select(F.col("source").alias("of"), (F.col("rest") / F.greatest(F.col("source_size"), F.lit(1))).alias("rate"))
    edges, at_edge = None, rows
    for level in range(LEVELS):
        sums = at_edge.groupBy("source", "band", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        if edges is None:
            group = Window.partitionBy("source", "band")
            sums = sums.join(rates, same("source", "of")).withColumn("budget", F.sum("words").over(group) * F.col("rate")).withColumn("edge", F.lit(0).cast("long")).drop("of", "rate")
        else:
            sums = sums.join(edges.select(F.col("source").alias("of"), F.col("band").alias("of_band"), "budget", "edge"), same("source", "of") & (F.col("band") == F.col("of_band"))).drop("of", "of_band")
        running = Window.partitionBy("source", "band").orderBy("bucket")
        sums = sums.withColumn("upto", F.sum("words").over(running)).where(F.col("upto") > F.col("budget"))
        first = F.min(F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("words")).alias("budget"), "edge"))
        edges = written(
            sums.groupBy("source", "band").agg(first.alias("first")).select(
                "source", "band", F.col("first.budget").alias("budget"), (F.col("first.edge") * (1 << BITS) + F.col("first.bucket")).alias("edge")
            ),
            "mix-edges",
        )
        found = edges.select(F.col("source").alias("of"), F.col("band").alias("of_band"), F.col("edge").alias("at"))
        upper = F.shiftrightunsigned("place", BITS * (LEVELS - 1 - level))
        at_edge = rows.join(found, same("source", "of") & (F.col("band") == F.col("of_band")) & (upper == F.col("at")), "left_semi")
    banded = lambda table: table.select(F.col("source").alias("of"), F.col("band").alias("of_band"), "edge")
    in_band = same("source", "of") & (F.col("band") == F.col("of_band"))
    above = rows.where("size > 0").join(banded(edges), in_band).where("place > edge").groupBy("source", "band").agg(F.min("place").alias("edge"))
    near_edge = banded(edges.select("source", "band", "edge").union(above))
    chosen = _fill(rows.where("size > 0").join(near_edge, in_band & (F.col("place") == F.col("edge")), "left_semi"), edges)
    goal_of = goals.select(F.col("source").alias("of"), "source_size", "target", "base")
    picked = chosen.select(F.col("source").alias("of"), F.col("doc_id").alias("of_id"), F.lit(1).alias("picked"))
    return (
        rows.join(goal_of, same("source", "of")).drop("of")
        .join(banded(edges), in_band, "left").drop("of", "of_band")
        .join(picked, same("source", "of") & same("doc_id", "of_id"), "left").drop("of", "of_id")
        .withColumn("extra", F.when(F.col("place") < F.col("edge"), 1).otherwise(F.coalesce("picked", F.lit(0))))
        .withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(F.col("base") + F.col("extra")).cast("int"))
        .select(*sized.columns, "source_size", "target", "copies")
    )


def _fill(near_edge: DataFrame, edges: DataFrame) -> DataFrame:
    """(source, doc_id) of the documents near the thresholds that still fit their source's budget, largest first.

    A threshold is one of 2^30 places, so there are about two such documents for each band of sizes. Two a band
    halve what is left from band to band, down to the smallest documents.
    """
    budgets = edges.groupBy(F.col("source").alias("of")).agg(F.sum("budget").alias("budget"))
    waiting = near_edge.groupBy("source", "doc_id").agg(F.sum("size").alias("size"))
    listed = waiting.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("size", "doc_id")), asc=False).alias("waiting"))
    start = F.struct(F.col("budget").alias("left"), F.expr("filter(waiting, x -> false)").alias("taken"))

    def take(state, row):
        fits = row["size"] <= state["left"]
        return F.struct(
            F.when(fits, state["left"] - row["size"]).otherwise(state["left"]).alias("left"),
            F.when(fits, F.array_append(state["taken"], row)).otherwise(state["taken"]).alias("taken"),
        )

    filled = listed.join(budgets, F.col("source").eqNullSafe(F.col("of"))).select("source", F.aggregate("waiting", start, take)["taken"].alias("taken"))
    return written(filled.select("source", F.inline("taken")).select("source", "doc_id"), "mix-filled")


def mix_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents: each one's size, its source's size and target, and the words taken from it."""
    sized = written(word_counts(read_table(spark, base_dir, "documents")), "mix-sizes")
    return choose_copies(sized, source_targets(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed(documents: DataFrame) -> DataFrame:
    """``documents`` repeated or left out as the mix demands, with the same columns.

    Ids may repeat or be null: rows that share id and source are taken equally often.
    """
    others = [c for c in documents.columns if c != "text"]
    rows = documents.select("doc_id", "source", "text", F.struct(*others).alias("others"))
    sized = written(word_counts(rows, "text", "others"), "mix-sizes")
    return (
        choose_copies(sized, source_targets(sized)).where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("text", "others.*").select(documents.columns)
    )
