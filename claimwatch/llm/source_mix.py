"""Mix sources to target weights by taking whole documents none, one or two times.

A source's target over its size is the number of copies that each of its documents should have. The
whole part is taken at once; pivotal rounding decides on the rest. It pairs two documents and moves
words between them, in a random direction that keeps every expectation, until one is taken or left.
The other goes on to the next pair. So a source's sum stays as it was until one document is open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwatch.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, most: float) -> DataFrame:
    """Targets for sources (source, source_size): ``total_share`` of all sizes, dealt out by weight.

    Weights repeat over the sources in code point order, null last. No target passes ``most`` times
    its source's size; what is above goes to the others by weight. With sources in the order in
    which they fill up, the level of the last ones follows from two running sums.
    """
    by_name, by_level = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full", "source")
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.get(F.array(*map(F.lit, map(float, weights))), place)
    rows = sizes.withColumn("weight", weight).withColumn("full", most * F.col("source_size") / F.col("weight"))
    full_before = F.coalesce(F.sum(most * F.col("source_size")).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = total_share * F.sum("source_size").over(Window.partitionBy())
    rows = rows.withColumn("level", (total - full_before) / weight_left)
    level = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "level"))).over(Window.partitionBy())["level"]
    return rows.select("source", "source_size", F.least(most * F.col("source_size"), level * F.col("weight")).alias("target"))


def settle(units: Column) -> Column:
    """Round an array of (doc_id, size, part) down to one open unit: (done: array of (doc_id, size, taken), open)."""
    kind = "struct<done:array<struct<doc_id:bigint,size:bigint,taken:boolean>>,open:struct<doc_id:bigint,size:bigint,part:double>>"

    def pair(state: Column, new: Column) -> Column:
        old = state["open"]
        fill, spare = (1 - old["part"]) * old["size"], old["part"] * old["size"]
        new_spare, new_fill = new["part"] * new["size"], (1 - new["part"]) * new["size"]
        to_old, to_new = F.least(fill, new_spare), F.least(spare, new_fill)
        uniform = F.shiftrightunsigned(F.xxhash64(old["doc_id"], new["doc_id"], F.lit("pair")), 11) / F.lit(float(1 << 53))
        toward_old = uniform * (to_old + to_new) < to_new
        old_done = F.when(toward_old, fill <= new_spare).otherwise(spare <= new_fill)
        moved = F.when(toward_old, to_old).otherwise(-to_new)
        done = F.when(old_done, old).otherwise(new)
        rest = F.when(old_done, F.struct(new["doc_id"].alias("doc_id"), new["size"].alias("size"), ((new_spare - moved) / new["size"]).alias("part"))).otherwise(
            F.struct(old["doc_id"].alias("doc_id"), old["size"].alias("size"), ((spare + moved) / old["size"]).alias("part")))
        done = F.struct(done["doc_id"].alias("doc_id"), done["size"].alias("size"), (toward_old == old_done).alias("taken"))
        return F.struct(F.concat(state["done"], F.array(done)).alias("done"), rest.alias("open")).cast(kind)

    start = F.struct(F.array().alias("done"), F.get(units, F.lit(0)).alias("open")).cast(kind)
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, pair)


def mix_sources(docs: DataFrame, weights: list[float] = (5, 2, 1), total_share: float = 1.5, most: float = 2.0,
                group: int = 256) -> DataFrame:
    """Choose how often to take each document so that the sources come near their target weights.

    Needs ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns for each row doc_id,
    size (words), source_size, target (its source's, in words), taken (words, repeats counted) and
    copies. A source's taken words differ from its target by less than its longest document. Draws
    come from ids, so that reruns agree. A null text has no words; null is a source of its own. A
    document without words is taken as often as the whole part says. Repeated rows each count. An
    empty table gives an empty result.

    Documents are rounded in groups of about ``group`` by a hash of their id; what each group leaves
    open is rounded in groups again, level by level, so that a source of any size is many small tasks.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size")).checkpoint()
    counts = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(counts.select("source", "source_size"), list(weights), total_share, most)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.select(F.xxhash64("source", F.col("source").isNull()).alias("source_key"), "source_size", "target",
                             F.floor(share).alias("whole"), (share - F.floor(share)).alias("part"))
    largest = counts.agg(F.max("n")).first()[0] or 0
    rows = rows.select("doc_id", "size", F.xxhash64("source", F.col("source").isNull()).alias("source_key")).join(targets, "source_key")
    open_rows = (F.col("size") > 0) & (F.col("part") > 0)

    groups = 1
    while groups * group < largest:
        groups *= group
    level = rows.where(open_rows).select("source_key", F.pmod(F.xxhash64("doc_id", F.lit("group")), F.lit(groups)).alias("group"),
                                         F.struct("doc_id", "size", "part").alias("unit"))
    settled = None
    while True:
        level = (level.repartition("source_key", "group").groupBy("source_key", "group").agg(F.array_sort(F.collect_list("unit")).alias("units"))
                 .select("source_key", "group", settle(F.col("units")).alias("state")).checkpoint())
        done = level.select("source_key", F.explode("state.done").alias("unit")).select("source_key", "unit.*")
        settled = done if settled is None else settled.union(done)
        level = level.select("source_key", F.floor(F.col("group") / group).alias("group"), F.col("state.open").alias("unit"))
        if groups == 1:
            break
        groups //= group
    uniform = F.shiftrightunsigned(F.xxhash64("unit.doc_id", F.lit("last")), 11) / F.lit(float(1 << 53))
    settled = settled.union(level.select("source_key", "unit.doc_id", "unit.size", uniform < F.col("unit.part")))

    copies = F.col("whole") + F.col("taken").cast("long")
    every = (settled.join(targets, "source_key").select("doc_id", "size", "source_size", "target", copies.alias("copies"))
             .union(rows.where(~open_rows).select("doc_id", "size", "source_size", "target", "whole")))
    return every.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
