"""Linking similar items: pairs from hash buckets, and the components that links make.

DataFrame functions only. Items have 64-bit ids; ``members`` rows say which item is in which bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import discard, settled

#: Buckets up to this size have all their pairs compared at once; larger ones start with their centre.
ALL_PAIRS = 16
#: Counters that say how frequent the elements of items are.
COUNTERS = 1 << 18


def classes(
    members: DataFrame, contents: Callable[[DataFrame], DataFrame], least: float,
    likely: Callable[[DataFrame], DataFrame] | None = None, all_pairs: int = ALL_PAIRS,
) -> DataFrame:
    """For each linked item (``id``) the smallest item of its class (``root``).

    Items are linked if they share a bucket and their Jaccard similarity is at least ``least``.
    ``members`` is read twice. ``contents`` takes a table of ``id`` and returns these items' ``id`` and ``items``, an array without repeats.
    ``likely`` may leave out pairs (``a``, ``b``) that can be told apart without their contents; it returns a settled table.
    """
    pairs, large = bucket_pairs(members, all_pairs)
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    if likely is not None:
        met, pairs = pairs, likely(pairs)
        discard(met)
        ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(large.select("id"))
    sets = settled(contents(ids.distinct()).withColumn("size", F.size("items")), "contents")
    roots = components(similar(pairs, sets, least))
    discard(pairs)
    if large.isEmpty():
        discard(large)
        discard(sets)
        return roots
    left = settled(_mixed(large, roots), "mixed")  # often few, and then the contents needn't be dealt out to find theirs
    mixed = settled(sets.join(left, "id"), "mixed-contents")
    discard(left)
    discard(sets)
    prefixes = settled(_prefixes(mixed, least), "prefixes")
    more = settled(similar(_apart(prefixes, least), mixed, least), "more-links")
    for table in (large, mixed, prefixes):
        discard(table)
    if more.isEmpty():
        discard(more)
        return roots
    joined = components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).union(more))
    discard(more)
    discard(roots)
    return joined


def _mixed(large: DataFrame, roots: DataFrame) -> DataFrame:
    """``id`` and ``root`` of each item in a large bucket that has items of several components."""
    rooted = large.join(roots, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("bucket")
    return rooted.join(mixed, "bucket").select("id", "root").distinct()


def _prefixes(contents: DataFrame, least: float) -> DataFrame:
    """The rarest elements of each item. ``contents``: ``id``, ``root``, ``items`` and ``size``.

    ``id``, ``root``, ``size`` (of the whole item), ``item``, an element, and ``left``, how many elements
    the item has from there on. So many are given that two items with a similarity of ``least`` have one in common.
    """
    elements = contents.select("id", "root", "size", F.explode("items").alias("item"))
    elements = elements.withColumn("counter", F.pmod("item", F.lit(COUNTERS)))
    counts = elements.groupBy("counter").agg(F.count("*").alias("n"))
    ordered = elements.join(F.broadcast(counts), "counter").groupBy("id", "root", "size").agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("ordered"))
    length = (F.col("size") - F.ceil(least * F.col("size") - 1e-9) + 1).cast("int")
    return ordered.select("id", "root", "size", F.posexplode(F.slice("ordered", 1, length)["item"]).alias("at", "item")).select("id", "root", "size", "item", (F.col("size") - F.col("at")).alias("left"))


def _apart(prefixes: DataFrame, least: float) -> DataFrame:
    """Pairs of items (``a``, ``b``) of different components that have one of their rarest elements in common.

    For each element, items outside its most frequent component are paired with all others, so
    that a large component costs no pairs of its own. Similar items have enough elements left from the
    first that they share, so other meetings are passed over.
    """
    held = prefixes.groupBy("item", "root").agg(F.count("*").alias("n"))
    main = held.groupBy("item").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("roots")).where("roots > 1").select("item", "main")
    shared = prefixes.join(main, "item")
    few = shared.where("root != main").select("item", *(F.col(x).alias(f"few_{x}") for x in ("id", "root", "size", "left")))
    close = F.least("left", "few_left") >= least / (1 + least) * (F.col("size") + F.col("few_size")) - 1e-9
    met = few.join(shared, "item").where("root != few_root").where(close)
    return met.select(F.least("id", "few_id").alias("a"), F.greatest("id", "few_id").alias("b")).distinct()


def bucket_pairs(members: DataFrame, all_pairs: int = ALL_PAIRS) -> tuple[DataFrame, DataFrame]:
    """Pairs of items (``a``, ``b``) to compare first, each once, and the rows of ``members`` in large buckets.

    The number of pairs grows as the rows of ``members``.

    In a bucket of at most ``all_pairs`` items every two are a pair. In a larger one, each item is
    paired with the bucket's centre: the item that shares the most buckets with others. Copies
    that were changed here and there stay closer to their original than to each other, and the
    original meets the most of them. Other pairs of large buckets are left to :func:`classes`.
    """
    sized = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = settled(members.join(sized.hint("shuffle_hash"), "bucket"), "shared-buckets")
    small = shared.where(F.col("n") <= all_pairs).select("bucket", "id")
    near = small.withColumnRenamed("id", "a").join(small.withColumnRenamed("id", "b"), "bucket").where("a < b").select("a", "b")
    met = shared.groupBy("id").agg(F.sum("n").alias("met"))
    large = settled(shared.where(F.col("n") > all_pairs).select("bucket", "id"), "large-buckets")
    centres = large.join(met, "id").groupBy("bucket").agg(F.max(F.struct("met", "id"))["id"].alias("centre"))
    far = large.join(centres, "bucket").where("id != centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
    pairs = settled(near.union(far).distinct(), "pairs")
    discard(shared)
    return pairs, large


def similar(pairs: DataFrame, contents: DataFrame, least: float) -> DataFrame:
    """The pairs whose Jaccard similarity is at least ``least``.

    ``contents``: ``id``, ``items``, an array without repeats, and its ``size``. Sizes meet first, so that the items of pairs
    too different in size aren't dealt out.
    """
    sizes = contents.select(F.col("id").alias("b"), "size")
    a, b = (contents.select(*(F.col(c).alias(n) for c, n in (("id", x), ("items", f"{x}_items"), ("size", f"{x}_size")))) for x in "ab")  # alike, so that they are dealt out once
    close = pairs.join(sizes, "b").join(a, "a").where(F.least("a_size", "size") >= least * F.greatest("a_size", "size")).drop("size")
    both, all_items = F.size(F.array_intersect("a_items", "b_items")), F.least("a_size", "b_size") + F.greatest("a_size", "b_size")
    return close.join(b, "b").where(both >= least / (1 + least) * all_items - 1e-9).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """For each linked item (``id``) the smallest item of its component (``root``), by distributed union-find.

    Large and small stars alternate: neighbours of an item are hung on the smallest of them, until
    every item hangs on its root. Rounds grow with the logarithm of a component's length.
    """
    edges, before = settled(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).where("id != root").distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select("root", "id"))
        least = both.groupBy("id").agg(F.min("root").alias("least"))
        large = both.join(least, "id").where("root > id").select(F.col("root").alias("id"), F.least("id", "least").alias("root")).distinct()
        lowest = large.groupBy("id").agg(F.min("root").alias("least"))
        small = large.join(lowest, "id").where("root != least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        last, edges = edges, settled(small.union(lowest.select("id", "least")).distinct(), "links")
        discard(last)
