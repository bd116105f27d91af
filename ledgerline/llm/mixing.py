"""Mixing of document sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import small, stored

#: White-space-separated words of a text.
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words per source: (source_key, source_size, target) from rows (source_key, source, size).

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words by them. No target passes ``most`` times its source's
    words; the excess goes to the others by weight. That is one common level of
    words per unit of weight, at which just the sources with the least words
    per weight are full; it is found with running sums over the sources.
    """
    if share > most:
        raise ValueError("the mix can't be larger than all sources at their limits")
    by_source = sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    limit = most * F.col("source_size")
    fullest_first = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    rest = fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (share * total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    # The level is right from the first source on that stays below its limit.
    levels = weighed.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < limit)
    first_open = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(
        fullest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.coalesce(first_open, F.lit(float("inf"))) * F.col("weight"), limit)
    return levels.select("source_key", "source_size", target.alias("target"))


def rows_before(groups: DataFrame, key: str, shard: str, before: str) -> DataFrame:
    """``groups`` (key, size, shard, rows) plus how many rows of their source stand before each in order of size and shard.

    Sums run over the sizes of a source, then over the shards within one size, so
    no task gets all groups of a source.
    """
    def earlier(rows: str, window) -> Column:
        return F.coalesce(F.sum(rows).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    sizes = groups.groupBy(key, "size").agg(F.sum("rows").alias(before))
    smaller = sizes.withColumn(before, earlier(before, Window.partitionBy(key).orderBy("size")))
    return groups.join(smaller, [key, "size"]).withColumn(
        before, F.col(before) + earlier("rows", Window.partitionBy(key, "size").orderBy(shard)))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 42, draws: int = 32, shard_rows: int = 50_000) -> DataFrame:
    """How often the mix takes each document: ``docs`` plus (size, source_size, target, copies).

    Within a source every document expects target / source_size copies. Running
    sums of these, plus one random offset per source, are cut at the integers:
    a document comes once for each integer that its stretch crosses. Documents
    stand in order of size, so each range of sizes gets its share of the words.
    Of ``draws`` random offsets the one whose words come closest to the target is used.

    Running sums are ranks times a constant. Ranks come from counts per (size,
    shard), summed over sizes and then shards, and a rank within the shard, so no source is
    sorted in one task. The same input and ``seed`` give the same mix. A
    null text has size 0; a null source is a source; repeated rows count one by
    one. Columns of these names in ``docs`` are replaced.
    """
    made = ("size", "source_size", "target", "copies")
    docs = docs.drop(*made)
    inner = {c: f"_{c}" for c in ("source_key", "shard", "before", "rank", "offset")}
    while set(inner.values()) & set(docs.columns):
        inner = {c: f"_{x}" for c, x in inner.items()}
    key, shard, before, rank, offset = inner.values()

    shards = max(1, docs.count() // shard_rows)
    rows = (docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long"))
            .withColumn(key, F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
            .withColumn(shard, F.pmod(F.xxhash64("doc_id"), F.lit(shards))))
    groups = stored(rows.groupBy(key, "source", "size", shard).agg(F.count("*").alias("rows")), "size-groups")
    targets = stored(source_targets(groups.select(F.col(key).alias("source_key"), "source",
                                                  (F.col("size") * F.col("rows")).alias("size")), weights, share, most),
                     "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    places = stored(rows_before(groups, key, shard, before)
                    .join(small(targets).withColumnRenamed("source_key", key), key), "size-places")

    def crossed(start, first, last):
        """Integers crossed by the copies that ranks after ``first`` up to ``last`` expect."""
        return F.floor(start + rate * last) - F.floor(start + rate * first)

    # Multiples of 2^-16, so that adding whole copies to them stays exact.
    starts = [F.pmod(F.xxhash64(F.lit(seed), F.lit(n), F.col(key)), F.lit(65_536)) / 65_536 for n in range(draws)]
    words = [F.sum(F.col("size") * crossed(s, F.col(before), F.col(before) + F.col("rows"))) for s in starts]
    nearest = F.array_min(F.array(*[F.struct(F.abs(w - F.col("target")).alias("off"), s.alias("start"))
                                    for w, s in zip(words, starts, strict=True)]))
    offsets = stored(places.groupBy(key, "target").agg(nearest["start"].alias(offset)).select(key, offset), "source-offsets")
    places = small(places.join(small(offsets), key)).select(key, "size", shard, before, offset, "source_size", "target")
    place = Window.partitionBy(key, "size", shard).orderBy("doc_id", F.xxhash64("text"))
    return (rows.join(places, [key, "size", shard])
            .withColumn(rank, F.col(before) + F.row_number().over(place))
            .withColumn("copies", crossed(F.col(offset), F.col(rank) - 1, F.col(rank)).cast("long"))
            .select(*docs.columns, *made))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns as they were."""
    mixed = mix_sources(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source"), **options)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
