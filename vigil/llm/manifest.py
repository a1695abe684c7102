"""A manifest of hashes for a table: one root that changes with any value, and a short proof for each row.

Rows are the leaves of a tree for each group, the groups' roots those of a tree above them. Each node is labelled with
the interval of leaf ranks that it covers. Labels alone say how nodes relate: an ancestor's interval contains the node's,
and what a parent's interval covers besides a node are the node's siblings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.ranks import ranked
from vigil.llm.storage import settled

#: Consecutive nodes that have one parent.
FANOUT = 8
STEP = "array<struct<left: string, right: string>>"


def digest(*parts: Column | str) -> Column:
    """The SHA-256 hash of all parts in a row, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def record(*values: Column | str) -> Column:
    """The hash of a row's values. A value counts with its length in bytes, so that no two rows look alike; null is ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf and its ``path``: at each level the hashes left and right of it."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: digest(step["left"], node, step["right"]))


def siblings(path: Column | str) -> Column:
    """The hashes of a path in a row, from the leaf's level up to the root's."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


@dataclass
class Tree:
    """The trees of all groups, by level. ``levels[k]`` has the parents of the nodes at height k.

    Parents have ``group``, ``last`` (the group's last leaf), ``lo`` and ``hi`` (the leaves that they cover), ``hash`` and
    ``children``: the same for each child, and the whole ``row`` for leaves.
    """

    levels: list[DataFrame] = field(default_factory=list)

    def roots(self) -> DataFrame:
        """``group`` and ``hash`` of each group's root."""
        return self._tops(self.levels[0]).unionByName(self._higher_tops()).select("group", "hash")

    def _tops(self, level: DataFrame) -> DataFrame:
        return level.where("lo = 0 AND hi = last").select("group", "lo", "hi", "hash")

    def _higher_tops(self) -> DataFrame:
        tops = self._tops(self.levels[0]).limit(0)
        for level in self.levels[1:]:
            tops = tops.unionByName(self._tops(level))
        return tops

    def paths(self, above: DataFrame) -> DataFrame:
        """Every leaf's ``row`` with its ``path`` and the other columns of ``above``, which has ``group``, its root's ``path`` and others.

        From the top down, nodes meet the level below in buckets of one parent's width: the node whose interval
        contains theirs is their parent. So no bucket grows with the table.
        """
        carried = [c for c in above.columns if c not in ("group", "path")]
        known = None
        for height in range(len(self.levels) - 1, -1, -1):
            width = FANOUT ** (height + 1)
            parents = self.levels[height].withColumn("bucket", F.floor(F.col("lo") / width))
            tops = self._tops(parents).drop("hash").join(above.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).drop("of")
            known = tops if known is None else known.unionByName(tops)
            over = known.select(F.col("group").alias("of"), F.floor(F.col("lo") / width).alias("in_bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"), "path", *carried)
            inside = F.col("group").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in_bucket")) & (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to"))
            met = parents.join(over, inside).select("group", "last", "children", "path", *carried, F.explode("children").alias("node"))
            hashes = lambda keep: F.array_join(F.transform(F.filter("children", keep), lambda c: c["hash"]), "")
            step = F.struct(hashes(lambda c: c["hi"] < F.col("node.lo")).alias("left"), hashes(lambda c: c["lo"] > F.col("node.hi")).alias("right"))
            path = F.when(F.col("last") == 0, F.col("path")).otherwise(F.concat(F.array(step), "path"))
            if height == 0:
                return met.select("node.row", path.alias("path"), *carried)
            known = settled(met.select("group", "node.lo", "node.hi", path.alias("path"), *carried), "paths")


def tree(leaves: DataFrame) -> Tree:
    """The trees over ``leaves``: ``group``, ``rank`` (from 0 in the group), ``hash`` and ``row``, whatever else belongs to a leaf."""
    last = leaves.groupBy("group").agg(F.max("rank").alias("last"))
    most = last.agg(F.max("last")).first()[0] or 0
    nodes = leaves.select("group", F.col("rank").alias("lo"), F.col("rank").alias("hi"), "hash", "row")
    out, width = Tree(), 1
    while width == 1 or width <= most:
        width *= FANOUT
        labels = [c for c in nodes.columns if c != "group" and c != "last"]
        grouped = nodes.groupBy("group", *(["last"] if out.levels else []), F.floor(F.col("lo") / width).alias("bucket"))
        level = grouped.agg(F.array_sort(F.collect_list(F.struct(*labels)), lambda a, b: F.signum(a["lo"] - b["lo"]).cast("int")).alias("children"))
        if not out.levels:
            level = level.join(last.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).drop("of")
        joined = F.sha2(F.array_join(F.transform("children", lambda c: c["hash"]), ""), 256)
        only = F.when(F.col("last") == 0, F.col("children")[0]["hash"]).otherwise(joined)  # a lone leaf is its group's root
        level = level.select("group", "last", F.array_min("children.lo").alias("lo"), F.array_max("children.hi").alias("hi"), only.alias("hash"), "children")
        out.levels.append(settled(level, "manifest"))
        nodes = out.levels[-1].where("NOT (lo = 0 AND hi = last)").select("group", "last", "lo", "hi", "hash")
    return out


def proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """A proof for each row: ``row`` with all its columns, ``path``, ``subroot`` (its group's root) and ``root``.

    ``leaf`` names the column with the row's hash (see :func:`record`). Leaves follow each other by ``order``, equal
    ones by their hash; groups follow each other by their name in bytes. A null comes first in both. A table without rows has no root.
    """
    named = rows.select(F.col(group).cast("string").alias("group"), F.col(order).alias("key"), F.col(leaf).alias("hash"), F.struct("*").alias("row"))
    lower = tree(ranked(named, ["group"], ["key", "hash"]))
    roots = lower.roots().select("group", "hash", F.struct("group", F.col("hash").alias("subroot")).alias("row"))
    numbered = ranked(roots, [], ["group"]).select(F.lit("").alias("group"), "rank", "hash", "row")
    upper = tree(numbered)
    start = upper.roots().select("group", F.array().cast(STEP).alias("path"), F.col("hash").alias("root"))
    above = settled(upper.paths(start).select("row.group", "path", "row.subroot", "root"), "subroots")
    return lower.paths(above)
