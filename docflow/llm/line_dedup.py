"""Removes lines that an earlier line repeats exactly or within one changed word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docflow.functions.scalar import bind
from docflow.llm.common import join_back, save
from docflow.plans.common import load

#: Lines of fewer words go only if repeated exactly: one word would be too large a part of them.
MIN_WORDS = 5
BROADCAST_ROWS = 1_000_000
BLANK = " \t\x0b\x0c\r"
LINE = ["line_a", "line_b"]


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line that isn't blank: its place, its text and a 128-bit key of it."""
    lines = docs.select("place.*", F.posexplode(F.split("row.text", "\n")).alias("line", "text"))
    return (lines.where(F.btrim("text", F.lit(BLANK)) != "")
            .select("no_id", "id", "doc", "line", "text", F.xxhash64("text").alias("line_a"), F.xxhash64(F.lit("b"), "text").alias("line_b")))


def _halves() -> Column:
    """Keys of a line's first and last half.

    Of two lines one word apart, one half is the same. The half of an odd number of words is
    taken without the middle word; an even number also gives its halves less one word, as the
    other line may have one word less.
    """
    n = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "), F.lit(""))) + 1
    half = F.floor(n / 2).cast("int")

    def keys(k: Column) -> list[Column]:
        return [F.xxhash64(F.lit(side), k, F.call_function("substring_index", "text", F.lit(" "), way * k)) for side, way in (("first", 1), ("last", -1))]

    return F.when(n >= MIN_WORDS, F.when(n % 2 == 0, F.array(*keys(half), *keys(half - 1))).otherwise(F.array(*keys(half))))


def _repeated(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The rows whose ``key`` (a long) another row has too."""
    keys = save(rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key), name)
    if keys.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(keys), key, "left_semi")
    return join_back(rows, keys, [key], "left_semi")


def _variants(lines: DataFrame) -> DataFrame:
    """All variants of each line with at most one word deleted, as hashed keys.

    A line's key combines a hash of each word with its position; words after the deleted one
    move up by one. ``at`` is the deleted position, -1 for the whole line.
    """
    words = lines.select("first.doc", "first.line", F.posexplode("words").alias("at", "word"))
    line = Window.partitionBy("doc", "line")
    before = line.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    here, moved = F.xxhash64("word", "at"), F.xxhash64("word", F.col("at") - 1)
    keyed = (words.withColumn("here", here).withColumn("moved", moved)
             .withColumn("whole", F.bit_xor("here").over(line)).withColumn("all_moved", F.bit_xor("moved").over(line))
             .withColumn("to_here", F.bit_xor("here").over(before)).withColumn("to_moved", F.bit_xor("moved").over(before)))
    rest = F.col("to_here").bitwiseXOR(F.col("here")).bitwiseXOR(F.col("all_moved")).bitwiseXOR(F.col("to_moved"))
    own = F.when(F.col("at") == 0, F.array(F.struct(F.lit(-1).alias("at"), F.col("whole").alias("key")))).otherwise(F.array())
    all_keys = F.concat(F.array(F.struct("at", rest.alias("key"))), own)
    return keyed.select("doc", "line", F.explode(all_keys).alias("variant")).select("doc", "line", "variant.*")


def _near_repeats(lines: DataFrame) -> DataFrame:
    """Lines (by key) with an earlier line one word apart.

    Two lines that lack the same word position and agree otherwise are a substitution; one that
    equals another less a word is a deletion. In both cases the earliest partner suffices, so a
    group of any size costs one row for each of its variants.
    """
    variants = save(_variants(lines), "line_variants")
    swapped = variants.where("at >= 0").select("doc", "line", F.xxhash64("key", "at").alias("key"), F.lit(0).alias("side"))
    cut = variants.select("doc", "line", F.xxhash64("key", F.lit("cut")).alias("key"), F.when(F.col("at") < 0, 1).otherwise(2).alias("side"))
    place = [F.col("first.doc").alias("doc"), F.col("first.line").alias("line")]
    member = save(_repeated(swapped.union(cut), "key", "variant_keys").join(lines.select(*place, "first"), ["doc", "line"])
                  .select("key", "side", "first"), "variant_members")
    side = [F.min(F.when(F.col("side") == k, F.col("first"))).alias(f"side{k}") for k in range(3)]
    earliest = member.groupBy("key").agg(*side)
    partner = F.when(F.col("side") == 0, F.col("side0")).when(F.col("side") == 1, F.col("side2")).otherwise(F.col("side1"))
    pairs = (join_back(member, earliest, ["key"]).select("first", partner.alias("other")).where("other < first").distinct()
             .select(F.col("first.doc").alias("doc"), F.col("first.line").alias("line"),
                     F.col("other.doc").alias("other_doc"), F.col("other.line").alias("other_line")))
    words = lines.select(*place, *LINE, "words")
    others = lines.select(*place, "words").toDF("other_doc", "other_line", "other_words")
    checked = pairs.join(words, ["doc", "line"]).join(others, ["other_doc", "other_line"])
    return checked.where(_one_word_apart(F.col("words"), F.col("other_words"))).select(*LINE).distinct()


def _one_word_apart(a: Column, b: Column) -> Column:
    """Edit distance in words of at most one: what the two share at the start and the end leaves one word at most."""
    longest = F.greatest(F.size(a), F.size(b))

    def shared(x: Column, y: Column) -> Column:
        return F.coalesce(F.nullif(F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), F.lit(False)), F.lit(0)) - 1,
                          longest)

    return shared(a, b) + shared(F.reverse(a), F.reverse(b)) >= longest - 1


def _alike(known: DataFrame, docs: DataFrame) -> DataFrame:
    """The words of each line of which another line has the same half; only such lines can be one word apart."""
    half = known.select("line_a", F.explode("halves").alias("half"))
    alike = _repeated(half, "half", "line_halves").select("line_a").distinct()
    lines = known.join(alike, "line_a", "left_semi").select(*LINE, "first")
    places = save(lines.groupBy(F.col("first.doc").alias("doc")).agg(F.collect_list(F.struct("first", *LINE)).alias("lines")), "alike_lines")
    if (places.agg(F.sum(F.size("lines"))).first()[0] or 0) <= BROADCAST_ROWS:
        places = F.broadcast(places)

    def words(row: Column) -> Column:
        return F.transform("lines", lambda at: F.struct(*[at[c].alias(c) for c in ("first", *LINE)],
                                                        F.split(F.get(row["text"], at["first"]["line"]), " ").alias("words")))

    found = docs.select(F.col("place.doc").alias("doc"), F.col("row.text").alias("text")).join(places, "doc")
    return save(found.select(F.explode(bind(words, text=F.split("text", "\n"))).alias("at")).select("at.*"), "alike_words")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with each repeated line removed from ``text``, and a column ``removed_lines``.

    The earliest copy of a line stays: that of the smallest doc_id (null last), then the first
    row, then the first line. A later line goes if it is the same, or, from five words
    (split at each space) on, if one word was changed, added or left out. Blank lines stay. A null text stays null,
    with 0 lines removed; a text of which all lines go becomes empty. All rows and all other
    columns stay as they are, repeated rows too (a second copy of a row loses its lines); a
    column named ``removed_lines`` is replaced. The work grows with the number of a text's lines, not with its square.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
                     F.monotonically_increasing_id().alias("doc"))
    stored = save(docs.select(place.alias("place"), F.struct("*").alias("row")), "line_documents")
    lines = _lines(stored)
    first = F.struct("no_id", "id", "doc", "line")
    known = save(lines.select(*LINE, first.alias("first"), _halves().alias("halves")).groupBy(*LINE)
                 .agg(F.min("first").alias("first"), F.count("*").alias("copies"), F.min("halves").alias("halves")), "lines")
    near = save(_near_repeats(_alike(known, stored)), "near_lines")

    repeated = (known.join(near.withColumn("near", F.lit(True)), LINE, "left").where("copies > 1 or near")
                .select(*LINE, F.col("first.doc").alias("first_doc"), F.col("first.line").alias("first_line"), "near"))
    gone = (join_back(lines.select("doc", "line", *LINE), repeated, LINE)
            .where("near or doc <> first_doc or line <> first_line")
            .groupBy("doc").agg(F.collect_list("line").alias("gone")))
    kept = bind(lambda own: F.transform(F.array_except(F.sequence(F.lit(0), F.size(own["lines"]) - 1), "gone"), lambda i: F.get(own["lines"], i)),
                lines=F.split("row.text", "\n"))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    cleaned = stored.withColumn("doc", F.col("place.doc")).join(gone, "doc", "left")
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return cleaned.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, without the lines that an earlier line of the corpus repeats."""
    return drop_repeated_lines(load(spark, folder, "documents"))
