"""Loyalty-card jobs: feed loading with quarantine, profile patching and enrichment, rankings, shelves, exports."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docflow.operators import reshape as R
from docflow.operators.aggregate import invert_rankings
from docflow.operators.telemetry import latest_by
from docflow.operators.updates import assign_ids
from docflow.plans.claims_jobs import main_address
from docflow.plans.common import load, run_dir, ts
from docflow.sources import landing as L
from docflow.sources import sinks

SEGMENT_FIELDS = [("XTRA_CARD_NBR", "bigint", None), ("MARKET_CD", "string", None), ("SEG_ID", "int", None),
                  ("AD_DT", "date", None), ("AD_VERSION_CD", "string", None), ("LATEST_PURCH_DT", "date", None),
                  ("EARLIEST_PURCH_DT", "date", None), ("HOME_STORE_NBR", "int", 0), ("TGT_GEO_MKT_CD", "string", None)]
RANK_FIELDS = [("XTRA_CARD_NBR", "bigint", None), ("RANK_TYPE_CD", "string", None), ("SKU_NBR", "bigint", None),
               ("SKU_RANK_NBR", "int", None), ("SKU_RANK_SCORE", "double", None), ("CREATE_DTTM", "timestamp", None)]
SEGMENT_COLS = [f[0] for f in SEGMENT_FIELDS]
RANK_COLS = [f[0] for f in RANK_FIELDS]
BROADCAST_PRODUCTS = 100_000


def _feed(spark: SparkSession, folder: str, prefix: str, suffix: str, sep: str, fields):
    files = L.select_files(load(spark, folder, "raw_files"), prefix, suffix)
    return L.parse_delimited(L.lines(files), sep, fields)


def segments(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """One segment row per card (last by path, then line), and the quarantined lines."""
    good, bad = _feed(spark, folder, "landing/feeds/market_segment/", ".dat", "|", SEGMENT_FIELDS)
    first_seen = good.groupBy(*SEGMENT_COLS).agg(F.max(F.struct("path", "line_no")).alias("__at"))
    ordered = first_seen.select(*SEGMENT_COLS, F.col("__at.path").alias("path"), F.col("__at.line_no").alias("line_no"))
    return latest_by(ordered, ["XTRA_CARD_NBR"], ["path", "line_no"], SEGMENT_COLS[1:]), bad


def rankings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Distinct good ranking lines, and the quarantined lines."""
    good, bad = _feed(spark, folder, "landing/feeds/sku_rank/", ".csv", ",", RANK_FIELDS)
    return good.select(*RANK_COLS).distinct(), bad


def card_segment_load(spark: SparkSession, folder: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Typed market-segment feed, one row per card; bad lines are written to a quarantine table."""
    seg, bad = segments(spark, folder)
    if write:
        sinks.write_snapshot(bad, f"{run_dir(spark, 'segment_load', out_dir)}/quarantine")
    return seg.select(*SEGMENT_COLS)


def card_rank_load(spark: SparkSession, folder: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Typed SKU-ranking feed, one row per distinct good line; bad lines are quarantined."""
    ranks, bad = rankings(spark, folder)
    if write:
        sinks.write_snapshot(bad, f"{run_dir(spark, 'rank_load', out_dir)}/quarantine")
    return ranks


RANK_ELEM = [c for c in RANK_COLS if c != "XTRA_CARD_NBR"]


def patch_cards(cards: DataFrame, seg: DataFrame, ranks: DataFrame, as_of, by: str = "feed-load") -> DataFrame:
    """Segment as a sub-document, rankings as sorted array additions, audit stamps on touched cards."""
    seg_doc = seg.select("XTRA_CARD_NBR", F.struct(*SEGMENT_COLS[1:]).alias("market_segment"))
    out = cards.select("XTRA_CARD_NBR", "updated_at", "updated_by").join(seg_doc, "XTRA_CARD_NBR", "left")
    out = R.lookup(out, ranks, "XTRA_CARD_NBR", "XTRA_CARD_NBR", "sku_rank", fields=RANK_ELEM,
                   order=(("SKU_RANK_NBR", True), ("SKU_NBR", True), ("RANK_TYPE_CD", True),
                          ("SKU_RANK_SCORE", True), ("CREATE_DTTM", True)))
    touched = F.col("market_segment").isNotNull() | (F.size("sku_rank") > 0)
    return (out.withColumn("updated_at", F.when(touched, as_of).otherwise(F.col("updated_at")))
            .withColumn("updated_by", F.when(touched, F.lit(by)).otherwise(F.col("updated_by"))))


def card_feed_patch(spark: SparkSession, folder: str, as_of: str = "2024-06-21T00:00:00Z", out_dir: str | None = None,
                    write: bool = True) -> DataFrame:
    """Cards patched from both feeds; unknown cards in the feeds are ignored and reported."""
    cards = load(spark, folder, "cards")
    seg, _ = segments(spark, folder)
    ranks, _ = rankings(spark, folder)
    out = patch_cards(cards, seg, ranks, ts(as_of)).select("XTRA_CARD_NBR", "market_segment", "sku_rank",
                                                           "updated_at", "updated_by")
    if write:
        base = run_dir(spark, "card_feed_patch", out_dir)
        snap = sinks.write_snapshot(out, f"{base}/cards")
        known = cards.select("XTRA_CARD_NBR")
        ignored = (seg.select("XTRA_CARD_NBR", F.lit("market_segment").alias("feed"))
                   .unionByName(ranks.select("XTRA_CARD_NBR", F.lit("sku_rank").alias("feed")))
                   .join(known, "XTRA_CARD_NBR", "left_anti").groupBy("feed").agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.concat(F.lit("ignored_"), F.col("feed")).alias("item"), "rows"))
        touched = F.col("market_segment").isNotNull() | (F.size("sku_rank") > 0)
        updated = (spark.read.parquet(snap).filter(touched)
                   .agg(F.count(F.lit(1)).alias("rows")).select(F.lit("cards_updated").alias("item"), "rows"))
        sinks.write_snapshot(updated.unionByName(ignored), f"{base}/patch_report")
        out = spark.read.parquet(snap)
    return out


def card_profile_enrich(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """Wide card profile: segment fields plus the card's top SKUs and best score."""
    cards = load(spark, folder, "cards").select("XTRA_CARD_NBR", "LAST_NAME")
    seg, _ = segments(spark, folder)
    ranks, _ = rankings(spark, folder)
    prof = cards.join(seg.select("XTRA_CARD_NBR", "MARKET_CD", "SEG_ID", "HOME_STORE_NBR"), "XTRA_CARD_NBR", "left")
    prof = R.lookup(prof, ranks, "XTRA_CARD_NBR", "XTRA_CARD_NBR", "__top", fields=["SKU_NBR", "SKU_RANK_NBR"],
                    order=(("SKU_RANK_NBR", True), ("SKU_NBR", True)), limit=top)
    best = ranks.groupBy("XTRA_CARD_NBR").agg(F.max("SKU_RANK_SCORE").alias("best_score"))
    return (prof.join(best, "XTRA_CARD_NBR", "left")
            .select("XTRA_CARD_NBR", "LAST_NAME", "MARKET_CD", "SEG_ID", "HOME_STORE_NBR",
                    F.transform("__top", lambda e: e["SKU_NBR"]).alias("top_skus"), "best_score"))


def sku_market_rankings(spark: SparkSession, folder: str, cap: int = 100) -> DataFrame:
    """Product -> market rankings: best rank per market over all cards, at most ``cap`` markets per product."""
    seg, _ = segments(spark, folder)
    ranks, _ = rankings(spark, folder)
    r = ranks.join(seg.select("XTRA_CARD_NBR", "MARKET_CD"), "XTRA_CARD_NBR", "inner")
    out = invert_rankings(r, "SKU_NBR", "MARKET_CD", "SKU_RANK_NBR", "XTRA_CARD_NBR", cap)
    return out.select("SKU_NBR", "MARKET_CD", F.col("best_rank").cast("int"), F.col("XTRA_CARD_NBRs").alias("cards"))


def assign_shelves(cards: DataFrame, products: DataFrame, key: str, product: str, size: int, seed: int) -> DataFrame:
    """Give each card ``min(size, products)`` distinct products, repeatable for a seed.

    Products are numbered. Each card draws its own random set of numbers by Floyd's method:
    the draw for ``j`` is any number up to ``j``, or ``j`` itself if that number was drawn before.
    """
    spark = cards.sparkSession
    numbered = assign_ids(products.select(product).distinct().withColumn("__h", F.xxhash64(F.lit(seed), F.col(product))),
                          "", 0, [F.col("__h").asc(), F.col(product).asc()], seq_col="__ord", id_col="__unused")
    n_products = numbered.count()
    if n_products == 0:
        return spark.createDataFrame([], f"shelf_id string, {key} bigint, position int, {product} bigint")
    take = min(size, n_products)

    def draw(drawn, j):
        number = F.pmod(F.xxhash64(F.lit(seed), F.col(key), j), j + 1)
        return F.concat(drawn, F.array(F.when(F.array_contains(drawn, number), j).otherwise(number)))

    last = F.sequence(F.lit(n_products - take).cast("long"), F.lit(n_products - 1).cast("long"))
    drawn = F.aggregate(last, F.array().cast("array<long>"), draw)
    slots = cards.select(key, F.posexplode(drawn).alias("position", "__ord"))
    catalogue = numbered.select("__ord", product)
    # every slot has its product; a left join never sends the slots, which Spark takes for as few as the cards, to every executor
    out = slots.join(F.broadcast(catalogue) if n_products <= BROADCAST_PRODUCTS else catalogue, "__ord", "left")
    return out.select(F.concat(F.lit("SH-"), F.col(key).cast("string"), F.lit("-"), F.col("position").cast("string")).alias("shelf_id"),
                      key, F.col("position").cast("int"), product)


def card_shelf_assignment(spark: SparkSession, folder: str, size: int = 60, seed: int = 11,
                          out_dir: str | None = None, write: bool = True) -> DataFrame:
    """A shelf of sampled products per card with ids ``SH-<card>-<position>``; written as the shelf table."""
    cards = load(spark, folder, "cards").select("XTRA_CARD_NBR")
    ranks, _ = rankings(spark, folder)
    out = assign_shelves(cards, ranks.select("SKU_NBR"), "XTRA_CARD_NBR", "SKU_NBR", size, seed)
    if write:
        out = spark.read.parquet(sinks.write_snapshot(out, f"{run_dir(spark, 'card_shelves', out_dir)}/shelves"))
    return out


def card_export_ranges(spark: SparkSession, folder: str, n_files: int = 4, out_dir: str | None = None) -> DataFrame:
    """Cards exported to CSV files by equal card-number ranges, one header per file."""
    cards = load(spark, folder, "cards")
    path = f"{run_dir(spark, 'card_export', out_dir)}/cards_csv"
    return sinks.export_csv(cards, "XTRA_CARD_NBR", n_files, path)


MATCH_FIELDS = ("last", "birth", "first", "postal")


def match_people(people: DataFrame, probes: DataFrame, person_key: str, probe_key: str, k: int, min_score: int = 2) -> DataFrame:
    """The ``k`` people who agree with each probe in most fields, at least ``min_score``; equal scores by ``person_key``.

    Both sides carry normalized ``last, birth, first, postal`` columns (null never agrees). People with
    the same values in a set of fields form a block, of which the ``k`` smallest keys suffice: whoever agrees
    with a probe in just these fields and comes later has ``k`` people before them that score as much. So a
    name and postcode that millions share costs each probe ``k`` rows, and the result is still exact. The
    score is the size of the largest set of fields in which the two meet. Of repeated keys the best row counts.
    """
    from itertools import combinations

    sets = [s for n in range(min_score, len(MATCH_FIELDS) + 1) for s in combinations(MATCH_FIELDS, n)]

    def blocks(df: DataFrame, key: str) -> DataFrame:
        keyed = [F.when(reduce(and_, [F.col(f).isNotNull() for f in fields]),
                        F.struct(F.lit(i).alias("fields"), F.lit(len(fields)).alias("score"),
                                 F.array(*[F.col(f).cast("string") for f in fields]).alias("values")))
                 for i, fields in enumerate(sets)]
        return df.select(key, F.explode(F.array_compact(F.array(*keyed))).alias("block")).distinct()

    place = Window.partitionBy("block").orderBy(person_key)
    first = blocks(people, person_key).withColumn("place", F.row_number().over(place)).where(F.col("place") <= k)
    met = (blocks(probes, probe_key).join(first, "block").groupBy(probe_key, person_key)
           .agg(F.max("block.score").cast("int").alias("score")))
    best = Window.partitionBy(probe_key).orderBy(F.col("score").desc(), F.col(person_key).asc())
    return met.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)


def _norm_name(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def member_card_match(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top loyalty-card candidates per member by agreement on last name, birth date, first name and postcode."""
    members = load(spark, folder, "members")
    probes = members.select("member_id", _norm_name(F.col("lastName")).alias("last"),
                            F.to_date("dateOfBirth").alias("birth"), _norm_name(F.col("firstName")).alias("first"),
                            main_address()["postalCode"].alias("postal"))
    cards = load(spark, folder, "cards").select("XTRA_CARD_NBR", _norm_name(F.col("LAST_NAME")).alias("last"),
                                                F.col("BIRTH_DT").alias("birth"), _norm_name(F.col("FIRST_NAME")).alias("first"),
                                                F.col("POSTAL_CD").alias("postal"))
    out = match_people(cards, probes, "XTRA_CARD_NBR", "member_id", k)
    return out.select("member_id", "rank", "XTRA_CARD_NBR", "score")
