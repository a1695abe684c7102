"""The prefix trie of conversations: which openings are shared, by how many, and what storing them once saves.

A node stands for a sequence of first turns; it is named by its smallest conversation and its depth. Totals
over subtrees come from parallel tree contraction: rounds of joins rake all leaves into their parents and
compress every chain of nodes with one child, however long, until no node is left. The nodes are then
put back in reverse order, each with the total of its whole subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.ranks import ranked
from vigil.llm.storage import discard, settled

#: Turns of a conversation that one task takes at a time.
CHUNK = 4096
KEY = ("depth", "key_a", "key_b")


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row for each turn: ``conv_id``, ``depth`` (from 1), the keys of the sequence up to this turn and up to the one before, and ``saved``.

    A key combines the hashes of the turns and their places by exclusive or, so long conversations can be keyed in parts.
    """
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    placed = ranked(turns.select("conv_id", "turn", content[0].alias("role"), content[1].alias("text")), ["conv_id"], ["turn", "role", "text"])
    hashed = placed.select("conv_id", "rank", F.xxhash64("rank", "role", "text").alias("a"), F.xxhash64("text", "role", "rank", F.lit(1)).alias("b"), F.length("text").cast("long").alias("saved"))
    chunked = hashed.withColumn("chunk", F.floor(F.col("rank") / CHUNK))
    upto = Window.partitionBy("conv_id", "chunk").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    within = chunked.withColumns({x: F.bit_xor(x[-1]).over(upto) for x in ("within_a", "within_b")})
    whole = chunked.groupBy("conv_id", "chunk").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = whole.select("conv_id", "chunk", *(F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(f"before_{x}") for x in "ab"))
    keyed = within.join(before, ["conv_id", "chunk"])
    keys = {f"key_{x}": F.col(f"within_{x}").bitwiseXOR(F.col(f"before_{x}")) for x in "ab"}
    return keyed.select("conv_id", (F.col("rank") + 1).alias("depth"), *(k.alias(n) for n, k in keys.items()), *(k.bitwiseXOR(F.col(n[-1])).alias(f"parent_{n}") for n, k in keys.items()), "saved")


def _digests(ends: DataFrame) -> DataFrame:
    """For each key the SHA-256 hash of its ``conv_id`` values, ascending and joined by commas. No task holds a whole list."""
    chunks = ranked(ends, [*KEY], ["conv_id"]).groupBy(*KEY, F.floor(F.col("rank") / CHUNK).alias("chunk"))
    lists = chunks.agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        out = lambda: pa.RecordBatch.from_pylist([dict(zip(KEY, last, strict=True)) | {"ends_sha256": digest.hexdigest()}], schema)
        schema = pa.schema([(k, pa.int64()) for k in KEY] + [("ends_sha256", pa.string())])
        for batch in batches:
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == last:
                    digest.update(b",")
                else:
                    if last:
                        yield out()
                    last, digest = key, sha256()
                digest.update(ids.encode())
        if last:
            yield out()

    ordered = lists.repartition(*KEY).sortWithinPartitions(*KEY, "chunk").select(*KEY, "ids")
    return ordered.mapInArrow(hashed, "depth long, key_a long, key_b long, ends_sha256 string")


def _jumped(chain: DataFrame) -> DataFrame:
    """``chain`` with every node pointing past the whole chain, and the sums up to there.

    ``open`` says that the next node is in the chain too. Each join doubles how far the open ones point.
    """
    while not chain.where("open").isEmpty():
        ahead = chain.select(F.col("id").alias("at"), F.col("next").alias("then"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"), F.col("open").alias("still"))
        moved = chain.where("open").join(ahead, F.col("next") == F.col("at")).withColumns({
            "next": F.col("then"), "leaves": F.col("leaves") + F.col("more_leaves"), "saved": F.col("saved") + F.col("more_saved"), "open": F.col("still"),
        })
        last, chain = chain, settled(chain.where("NOT open").unionByName(moved.select(*chain.columns)), "chains")
        discard(last)
    return chain


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """``id``, ``leaves`` and ``saved`` of each node's whole subtree, by tree contraction.

    ``nodes`` has ``id``, ``parent`` (null for a root), ``depth`` and the node's own ``saved``. A node's subtree includes itself.
    """
    children = nodes.where("parent IS NOT NULL").select(F.col("parent").alias("id")).distinct().withColumn("inner", F.lit(True))
    own = nodes.join(children, "id", "left").select("id", "parent", "depth", F.when(F.col("inner"), 0).otherwise(1).cast("long").alias("leaves"), "saved")
    # What lies on the way from a node up to its parent, from nodes taken out in between.
    live = settled(own.withColumns({"way_leaves": F.lit(0).cast("long"), "way_saved": F.lit(0).cast("long")}), "live")
    raked, compressed = [], []
    while not live.isEmpty():
        kids = live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("kids"))
        marked = settled(live.join(kids, "id", "left"), "marked")
        discard(live)
        leaves = marked.where("kids IS NULL")
        raked.append(settled(leaves.select("id", "leaves", "saved"), "raked"))
        given = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(
            F.sum(F.col("leaves") + F.col("way_leaves")).alias("given_leaves"), F.sum(F.col("saved") + F.col("way_saved")).alias("given_saved"), F.count("*").alias("gone"))
        got = lambda c: F.coalesce(F.col(c), F.lit(0))
        left = marked.where("kids IS NOT NULL").join(given, "id", "left").withColumns({
            "leaves": F.col("leaves") + got("given_leaves"), "saved": F.col("saved") + got("given_saved"), "kids": F.col("kids") - got("gone"),
        })
        left = settled(left.select(*marked.columns), "left")
        discard(marked)
        single = left.where("kids = 1")
        child = left.select(F.col("id").alias("next"), F.col("parent").alias("of"), (F.col("kids") == 1).alias("open"), F.col("way_leaves").alias("next_leaves"), F.col("way_saved").alias("next_saved"))
        chain = single.join(child, F.col("id") == F.col("of")).drop("of", "kids").withColumns({"leaves": F.col("leaves") + F.col("next_leaves"), "saved": F.col("saved") + F.col("next_saved")})
        chain = _jumped(settled(chain.drop("next_leaves", "next_saved"), "chains"))
        compressed.append(chain)
        top = chain.groupBy(F.col("next").alias("id")).agg(F.min_by(F.struct(
            F.col("parent").alias("parent"), (F.col("way_leaves") + F.col("leaves")).alias("way_leaves"), (F.col("way_saved") + F.col("saved")).alias("way_saved")), "depth").alias("top"))
        rest = left.where("kids != 1").join(top, "id", "left")
        moved = [F.when(F.col("top").isNotNull(), F.col(f"top.{c}")).otherwise(F.col(c)).alias(c) for c in ("parent", "way_leaves", "way_saved")]
        live = settled(rest.select("id", "depth", "leaves", "saved", *moved), "live")
        discard(left)
    discard(live)
    totals = None
    for leaves, chain in zip(reversed(raked), reversed(compressed), strict=True):
        if totals is None:
            totals = leaves
            continue
        end = totals.select(F.col("id").alias("next"), F.col("leaves").alias("end_leaves"), F.col("saved").alias("end_saved"))
        back = chain.join(end, "next").select("id", (F.col("leaves") + F.col("end_leaves")).alias("leaves"), (F.col("saved") + F.col("end_saved")).alias("saved"))
        last, totals = totals, settled(totals.union(leaves).union(back), "totals")
        for table in (last, leaves, chain):
            discard(table)
    return own.select("id", "leaves", "saved") if totals is None else totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``); other columns are ignored.

    Turns are ordered by ``turn``, null first, equal ones by role and text; a null role or text counts as empty, and a
    repeated row is a turn of its own. ``conversations`` (``conv_id``) may add conversations without a turn; they only
    belong to the root. Without any conversation there is no root. Whole texts count.

    Per node: ``conv_id`` (its smallest conversation) and ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs`` that start with it, ``n_children``, ``n_leaves`` and ``saved`` of its subtree, and ``ends_sha256``, a
    fingerprint of the conversations that end there. ``saved`` counts the characters that need not be stored again:
    those of the node's last turn for every conversation but one.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = settled(ids.where("conv_id IS NOT NULL").distinct(), "conversations")
    rows = settled(_prefixes(turns.where("conv_id IS NOT NULL")), "prefixes")
    zero = F.lit(0).cast("long")
    root = ids.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*(zero.alias(k) for k in KEY), "conv_id", "n_convs", *(F.lit(None).cast("long").alias(f"parent_{k}") for k in KEY[1:]), zero.alias("saved"))
    found = rows.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(f"parent_{k}").alias(f"parent_{k}") for k in KEY[1:]), F.min("saved").alias("saved"))
    keyed = settled(found.unionByName(root), "keyed")
    over = keyed.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), *(F.col(k).alias(f"parent_{k}") for k in KEY[1:]))
    name = lambda conv, depth: F.struct(F.col(conv).alias("conv_id"), depth.alias("depth"))
    nodes = settled(keyed.join(over, ["depth", *(f"parent_{k}" for k in KEY[1:])], "left").select(
        name("conv_id", F.col("depth")).alias("id"), F.when(F.col("depth") > 0, name("parent_conv_id", F.col("depth") - 1)).alias("parent"),
        *KEY, "n_convs", ((F.col("n_convs") - 1) * F.col("saved")).alias("saved"),
    ), "nodes")
    ends = rows.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end"))
    ends = ids.join(ends, "conv_id", "left").select("conv_id", *(F.coalesce(f"end.{k}", zero).alias(k) for k in KEY))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    totals = subtree_totals(nodes.select("id", "parent", "depth", "saved"))
    out = nodes.drop("saved").join(totals, "id").join(children, "id", "left").join(_digests(ends), [*KEY], "left")
    return out.select(
        "id.conv_id", "depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", F.coalesce("n_children", zero).alias("n_children"),
        F.col("leaves").alias("n_leaves"), "saved", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
