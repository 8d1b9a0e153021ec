"""Mixes documents of overlapping sources to target weights by minimum-cost flow."""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docflow.llm.common import save
from docflow.plans.common import load

#: At least so many documents (or all) to each side of a selection's end are weighed against each other, to come close to its size.
CLOSE_DOCUMENTS = 1000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], limit: float, total: float) -> dict[str | None, float]:
    """Share ``total`` by weight, in the sources' order by code point (null last), the weights repeating.

    No target exceeds ``limit`` times its source's size; the rest goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left = order
    while left:
        share = total / sum(weight[s] for s in left)
        full = [s for s in left if weight[s] * share > limit * sizes[s]]
        for s in full or left:
            targets[s] = float(limit * sizes[s]) if full else weight[s] * share
        if not full:
            break
        total -= sum(targets[s] for s in full)
        left = [s for s in left if s not in full]
    return {s: targets[s] for s in order}


def route(capacity: dict[int, int], members: dict[int, list[int]], quota: dict[int, int], epochs: int = 3) -> dict[int, int]:
    """Words to take of each pattern of sources, so that the quotas fill with as little repetition as possible.

    A pattern gives its ``capacity`` once for free, and again at a cost that rises with each
    epoch. All costs lie on the patterns' own arcs, so the cheapest flow fills the quotas with first epochs
    as far as they go, then with second ones, and so on; each round finds augmenting paths.
    """
    flow = {p: dict.fromkeys(members[p], 0) for p in capacity}
    givers: dict[int, set[int]] = {s: set() for s in quota}
    need, taken = dict(quota), dict.fromkeys(capacity, 0)
    for epoch in range(1, epochs + 1):
        for pattern in capacity:
            while taken[pattern] < epoch * capacity[pattern]:
                came: dict[int, tuple[int, int] | None] = dict.fromkeys(members[pattern])
                todo, end = deque(came), None
                while todo:
                    source = todo.popleft()
                    if need[source] > 0:
                        end = source
                        break
                    for other in givers[source]:
                        for s in members[other]:
                            if s not in came:
                                came[s] = (source, other)
                                todo.append(s)
                if end is None:
                    break
                path, most, s = [], min(need[end], epoch * capacity[pattern] - taken[pattern]), end
                while step := came[s]:
                    path.append((step[1], step[0], s))
                    most = min(most, flow[step[1]][step[0]])
                    s = step[0]
                flow[pattern][s] += most
                givers[s].add(pattern)
                for other, less, more in path:
                    flow[other][less] -= most
                    flow[other][more] += most
                    givers[more].add(other)
                    if not flow[other][less]:
                        givers[less].discard(other)
                taken[pattern] += most
                need[end] -= most
    return taken


def nearest(sizes: list[int], goal: int) -> list[bool]:
    """Choose among ``sizes`` so that the sum comes near ``goal``.

    Takes each one that still fits. If a gap stays, it may be better to take the smallest of the others too, and to give back
    what was taken, the largest first, as far as that is too much.
    """
    taken, gap = [], goal
    for size in sizes:
        taken.append(size <= gap)
        gap -= size * taken[-1]
    more = min((i for i, size in enumerate(sizes) if not taken[i]), key=lambda i: sizes[i], default=None)
    if not gap or more is None:
        return taken
    swapped, over = list(taken), sizes[more] - gap
    swapped[more] = True
    for i in sorted((i for i, t in enumerate(taken) if t), key=lambda i: -sizes[i]):
        if sizes[i] <= over:
            swapped[i], over = False, over - sizes[i]
    return swapped if over < gap else taken


def _choose(items: DataFrame, quotas: DataFrame, documents: int) -> DataFrame:
    """Choose how often each of ``items`` (item, order, pattern, size) is taken, so that each pattern gives its quota.

    ``quotas`` has ``pattern``, its ``total`` size and its ``quota``, both in words. Every
    document is taken for the pattern's full epochs. The rest goes by ``order``: all documents
    up to a point, and around it those that bring the sum nearest. Sums of ranges of the order find that point, so no
    task sorts a whole pattern; ranges and the documents of one grow with the root of ``documents``. Adds ``copies``, 1 for documents without words.
    """
    bits = max(12, documents.bit_length() // 2)
    dealt = items.withColumn("bucket", F.shiftrightunsigned("order", 64 - bits).cast("int"))
    pattern = Window.partitionBy("pattern")
    so_far = pattern.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    epochs = F.when(F.col("total") > 0, F.floor(F.col("quota") / F.col("total"))).otherwise(0).cast("int")
    points = (dealt.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
              .withColumn("upto", F.sum("words").over(so_far)).withColumn("seen", F.sum("documents").over(so_far))
              .join(F.broadcast(quotas.withColumn("epochs", epochs)), "pattern")
              .withColumn("rest", F.col("quota") - F.col("epochs") * F.col("total"))
              .withColumn("point", F.coalesce(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("seen"))).over(pattern), F.lit(0))))
    whole = (F.col("upto") <= F.col("rest")) & (F.col("seen") <= F.col("point") - CLOSE_DOCUMENTS)
    start = points.groupBy("pattern").agg(
        F.max("epochs").alias("epochs"), F.max("rest").alias("rest"),
        *[F.coalesce(F.max(F.when(whole, F.col(c))), F.lit(none)).alias(name)
          for c, none, name in (("bucket", -1, "whole"), ("upto", 0, "filled"))])
    tried = (F.col("bucket") > F.col("whole")) & (F.col("seen") - F.col("documents") < F.col("point") + CLOSE_DOCUMENTS)
    plan = save(points.select("pattern", "bucket", "seen", "documents", "point").join(F.broadcast(start), "pattern")
                .groupBy("pattern", *start.columns[1:]).agg(F.max(F.when(tried, F.col("bucket"))).alias("last")), "mix_points")
    dealt = dealt.join(F.broadcast(plan), "pattern")

    def fill(group):
        group = group.sort_values(["order", "size"], kind="stable")
        more = nearest(group["size"].tolist(), int(group["rest"].iat[0] - group["filled"].iat[0]))
        return group[["item", "pattern", "size"]].assign(copies=group["epochs"] + more)

    edge = F.coalesce((F.col("bucket") > F.col("whole")) & (F.col("bucket") <= F.col("last")), F.lit(False))
    last = dealt.where(edge).select("item", "pattern", "size", "order", "epochs", "rest", "filled").groupBy("pattern")
    rest = dealt.where(~edge).select("item", "pattern", "size", (
        F.col("epochs") + (F.col("bucket") <= F.col("whole")).cast("int")).alias("copies"))
    chosen = rest.union(last.applyInPandas(fill, "item long, pattern int, size long, copies int"))
    return chosen.withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(F.col("copies")))


def mix(items: DataFrame, weights: tuple[float, ...] = (5, 2, 1), limit: int = 3) -> tuple[DataFrame, DataFrame]:
    """Decide how often to repeat each document, so that each source gives its share of the words.

    ``items`` has ``item`` (long), ``order`` (a random long that reruns repeat), ``sources`` (array of the
    sources that hold the document) and ``size`` (words). The driver sees one row for each distinct set of
    sources. Returns the items with ``pattern``, ``size`` and ``copies``, and the sources of each ``pattern``
    with ``source_size`` and ``target``. No document is taken more than ``limit`` times. A target that the
    overlaps of its sources can't reach is filled as far as they go.
    """
    spark = items.sparkSession
    items = save(items.withColumn("sources", F.array_sort(F.array_distinct("sources"))), "mix_items")
    found = items.groupBy("sources").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    sets = [(tuple(r["sources"]), r["size"]) for r in found]
    sets.sort(key=lambda x: [(s is None, s or "") for s in x[0]])
    sizes: dict[str | None, int] = {}
    for names, size in sets:
        for name in names:
            sizes[name] = sizes.get(name, 0) + size
    targets = source_targets(sizes, weights, limit, float(sum(size for _, size in sets)))
    number = {name: i for i, name in enumerate(targets)}
    taken = route({p: size for p, (_, size) in enumerate(sets)}, {p: [number[s] for s in names] for p, (names, _) in enumerate(sets)},
                  {number[s]: round(t) for s, t in targets.items()}, limit)
    quotas = spark.createDataFrame([(p, list(names), size, taken[p]) for p, (names, size) in enumerate(sets)],
                                   "pattern int, sources array<string>, total long, quota long")
    placed = items.join(F.broadcast(quotas.select("pattern", F.col("sources").alias("_sources"))),
                        F.col("sources").eqNullSafe(F.col("_sources"))).drop("_sources", "sources")
    named = spark.createDataFrame([(p, s, sizes[s], targets[s]) for p, (names, _) in enumerate(sets) for s in names],
                                  "pattern int, source string, source_size long, target double")
    return _choose(placed, quotas.drop("sources"), sum(r["documents"] for r in found)), named


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), limit: int = 3) -> DataFrame:
    """Repeat or leave out rows of ``docs`` so that the words of each ``source`` come near its target.

    A null source is a source of its own. Documents without words are kept once. The columns stay as they are.
    """
    stored = save(docs.select(F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")), "mix_documents")
    items = stored.select("item", F.xxhash64("row.doc_id", "row.text").alias("order"), F.array("row.source").alias("sources"),
                          word_count(F.col("row.text")).alias("size"))
    chosen = mix(items, weights, limit)[0].where("copies > 0").select("item", "copies")
    return (stored.join(chosen, "item").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    docs = load(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    chosen, sources = mix(docs.select(F.col("doc_id").alias("item"), F.xxhash64("doc_id", "size").alias("order"),
                                      F.array("source").alias("sources"), "size"))
    return (chosen.join(F.broadcast(sources), "pattern")
            .select(F.col("item").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
