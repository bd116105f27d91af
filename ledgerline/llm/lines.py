"""Removal of repeated and nearly repeated lines across documents.

Equal lines match at any length. Longer lines also match if one edit (a character
changed, added or left out) turns one into the other. Such lines share a deletion variant: leaving out the edited character
gives the same string. Variants are emitted as hashed keys and joined on equality.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import small, stored, text_key


def _lines(docs: DataFrame) -> DataFrame:
    """(place, line, n, digest) of every line that isn't empty."""
    split = docs.select("doc_id", text_key().alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return (split.where(F.col("line") != "")
            .select(F.struct("doc_id", "text_key", "line_no").alias("place"), "line", F.char_length("line").alias("n"),
                    F.xxhash64("line").alias("h1"), F.xxhash64(F.lit("."), "line").alias("h2")))


def _halves(length: Column) -> list[Column]:
    """Keys of a line's first and last part, taken as a line of ``length`` characters or one more.

    One edit leaves one of these parts as it was, so lines without a common key can't match.
    """
    half = F.floor(length / 2).cast("int")
    return [F.xxhash64(F.lit("first"), length, F.left("line", half)),
            F.xxhash64(F.lit("last"), length, F.right("line", length - half))]


def _blocks(lines: DataFrame) -> DataFrame:
    """Every line cut in blocks of about the square root of its length: (around, side, t, inside, place).

    ``around`` hashes all that a block leaves of its line, once for the whole block. ``side`` is 0 for
    partners of one length (a changed character), 1 for lines that lack a
    character of their partner, and 2 for those that have one more.
    """
    return (_side(lines, 0, F.col("n")).unionByName(_side(lines, 1, F.col("n")))
            .unionByName(_side(lines.where("n > 1"), 2, F.col("n") - 1)))


def _side(lines: DataFrame, side: int, length: Column) -> DataFrame:
    """Blocks of one side, for partners whose shorter line has ``length`` characters."""
    size = F.ceil(F.sqrt(length)).cast("int")

    def cut(t: Column) -> Column:
        after = F.greatest(length - (t + 1) * size, F.lit(0))
        around = F.xxhash64(F.lit(min(side, 1)), length, t, F.left("line", t * size), F.right("line", after))
        return F.struct(around.alias("around"), t.alias("t"),
                        F.substring("line", t * size + 1, F.col("n") - after - t * size).alias("inside"))

    blocks = F.sequence(F.lit(0), (F.ceil(length / size) - 1).cast("int"))
    return (lines.select("place", F.explode(F.transform(blocks, cut)).alias("b"))
            .select("b.*", F.lit(side).alias("side"), "place"))


def _variants(blocks: DataFrame) -> DataFrame:
    """(key, side, place) for every way to leave one character out of a block, and for the whole ones of side 1."""

    def without(p: Column) -> Column:
        # A changed character stands at one place in both lines; an added one needn't.
        return F.xxhash64("around", F.when(F.col("side") == 0, p).otherwise(0), F.concat(
            F.left("inside", p - 1), F.substring("inside", p + 1, F.char_length("inside"))))

    every = F.transform(F.sequence(F.lit(1), F.char_length("inside")), without)
    whole = F.array(F.xxhash64("around", F.lit(0), "inside"))
    keys = F.when(F.col("side") == 1, whole).when(F.char_length("inside") > 0, every)
    return blocks.select(F.explode(keys).alias("key"), "side", "place")


def _texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(place, line, n) for stored ``places``."""
    wanted = places.groupBy(F.col("place.doc_id").alias("id"), F.col("place.text_key").alias("key")).agg(
        F.collect_list("place.line_no").alias("numbers"))
    found = docs.select("doc_id", text_key().alias("text_key"), "text").join(
        small(stored(wanted, "line-owners")), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    return (found.dropDuplicates(["doc_id", "text_key"])
            .select("doc_id", "text_key", "numbers", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.array_contains("numbers", F.col("line_no")))
            .select(F.struct("doc_id", "text_key", "line_no").alias("place"), "line", F.char_length("line").alias("n")))


def matching_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Lines that don't stay: (doc_id, text_key, line_no), in order of documents and lines.

    A line goes if an earlier line is equal to it or one edit away, whether or not
    that one stays itself. Documents count in order of doc_id, nulls first.
    Under ``min_chars`` characters only equal lines match, since one edit makes
    another word or number of a short line. Empty lines always stay.
    """
    different = stored(_lines(docs).groupBy(
        "h1", "h2", "n", *[k.alias(f"k{i}") for i, k in enumerate(_halves(F.col("n")) + _halves(F.col("n") - 1))])
        .agg(F.min("place").alias("place"), F.count("*").alias("copies")), "different-lines")
    halves = different.where(F.col("n") >= min_chars).select("h1", "place", F.explode(F.array("k0", "k1", "k2", "k3")).alias("key"))
    shared = stored(halves.groupBy("key").agg(F.min("h1").alias("a"), F.max("h1").alias("b")).where("a <> b").select("key"),
                    "shared-halves")
    places = stored(halves.join(small(shared), "key", "left_semi").select("place").distinct(), "line-candidates")
    lines = stored(_texts(docs, places), "candidate-lines")

    # Only blocks whose surroundings two lines share can hold the one edit between them.
    blocks = stored(_blocks(lines).withColumn("line", F.xxhash64("place")), "line-blocks")
    alike = (blocks.groupBy("around").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("around"))
    keys = stored(_variants(blocks.join(small(stored(alike, "shared-surroundings")), "around")), "line-variants")
    first = lambda *sides: F.min(F.when(F.col("side").isin(*sides), F.col("place")))
    leads = keys.groupBy("key").agg(first(0).alias("s0"), first(1).alias("s1"), first(2).alias("s2"), F.max("place").alias("last"))
    leads = stored(leads.where("s0 < last or (s1 is not null and s2 is not null)").drop("last"), "first-of-variant")
    partner = F.when(F.col("side") == 0, F.col("s0")).when(F.col("side") == 1, F.col("s2")).otherwise(F.col("s1"))
    pairs = (keys.join(small(leads), "key").select("place", partner.alias("earlier")).where("earlier < place").distinct())
    near = (pairs.join(lines.select("place", F.col("line").alias("one")), "place")
            .join(lines.select(F.col("place").alias("earlier"), F.col("line").alias("other")), "earlier")
            .where(F.levenshtein("one", "other", 1).between(0, 1)).select("place").distinct().withColumn("near", F.lit(True)))

    going = stored(different.join(near, "place", "left").where("copies > 1 or near")
                   .select("h1", "h2", F.col("place").alias("first"), F.coalesce("near", F.lit(False)).alias("near")),
                   "repeated-lines")
    return (_lines(docs).join(small(going), ["h1", "h2"]).where("near or place <> first").select("place.*"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that :func:`matching_lines` finds.

    Adds (n_lines, dropped_lines), replacing columns of these names; other columns stay
    as they are. A null text stays null with 0 lines; rows that repeat id and text
    lose the same lines.
    """
    made = ("n_lines", "dropped_lines")
    dropped = (matching_lines(docs, min_chars).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
               .agg(F.collect_set("line_no").alias("_numbers")))
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in made]).alias("row"), F.split("text", "\n").alias("lines"),
                       text_key().alias("key"))
    numbers = F.coalesce("_numbers", F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), numbers)
    text = F.when(F.size(numbers) > 0, F.array_join(F.transform(stay, lambda i: F.col("lines")[i]), "\n")).otherwise(F.col("row.text"))
    joined = rows.join(small(stored(dropped, "dropped-lines")), F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
    return (joined.select(F.col("row").withField("text", text).alias("row"), F.coalesce(F.size("lines"), F.lit(0)).alias("n"),
                          F.size(numbers).alias("gone"))
            .select("row.*", F.greatest("n", F.lit(0)).alias("n_lines"), F.col("gone").alias("dropped_lines")))
