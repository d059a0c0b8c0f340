"""A nearest-neighbour index kept as tables and updated in place.

The vectors lie in the leaves of a tree, one stored partition per leaf.  A
leaf that outgrows its size is cut into eight along the axis on which its
vectors spread most; the cuts are kept, so later vectors find their leaf by
walking down.  An update rewrites only the leaves whose entries change, and
searches read the tree as it is stored.

Every entry has the time from which and, once replaced or deleted, until
which it holds.  A query names a moment and sees the entries of that moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators import knn
from fleetspark.sources.store import Store

FAN = knn.FAN
LEAF_ROWS = 4096
OPEN = (1 << 63) - 1  # end of an entry that still holds
ENTRY = "id string, version int, _vec array<double>, _at array<double>, _from long, _to long, leaf long"


def _depth(node: int) -> int:
    return (node.bit_length() - 1) // 3  # the root is 1 and the children of n start at 8 n


class VectorIndex:
    """Versioned vectors of one length in a store; a vector must not be zero."""

    def __init__(self, store: Store, name: str = "vector_index", leaf_rows: int = LEAF_ROWS):
        self.store, self.name, self.leaf_rows = store, name, leaf_rows

    def _table(self, part: str, schema: str) -> DataFrame:
        name = f"{self.name}_{part}"
        return self.store.table(name) if self.store.exists(name) else self.store.spark.createDataFrame([], schema)

    def leaves(self) -> DataFrame:
        """One row per leaf in use: ``leaf`` and the box around its vectors."""
        return self._table("leaves", "leaf long, _low array<double>, _high array<double>")

    def cuts(self) -> DataFrame:
        """How inner nodes deal out vectors: ``leaf`` (the node), the number of the ``axis`` and its ``cuts``."""
        return self._table("cuts", "leaf long, axis int, cuts array<double>")

    def entries(self) -> DataFrame:
        """All entries; files of leaves that have been cut since are left out."""
        return self._table("entries", ENTRY).join(self.leaves().select("leaf"), "leaf", "left_semi").select(
            *[c.split()[0] for c in ENTRY.split(", ")])

    def _axes(self, points: DataFrame) -> list[list[float]]:
        """The axes along which leaves are cut, found once from the first vectors."""
        name = f"{self.name}_axes"
        if not self.store.exists(name):
            dim = len(points.first()["vector"])
            units = knn._prepare(points, "id", "vector", "cosine", dim)
            axes = knn.principal_axes(units, dim, knn.AXES)
            self.store.overwrite(name, self.store.spark.createDataFrame(list(enumerate(axes)), "position int, axis array<double>"),
                                 "Axes of the neighbour index")
        return [r["axis"] for r in self.store.table(name).orderBy("position").collect()]

    @staticmethod
    def _down(points: DataFrame, cuts: DataFrame) -> DataFrame:
        """Moves points in the nodes of ``cuts`` one level down; others stay."""
        below = F.size(F.filter("cuts", lambda c: c < F.element_at("_at", F.col("axis") + 1)))
        return points.join(cuts, "leaf", "left").withColumn(
            "leaf", F.when(F.col("cuts").isNull(), F.col("leaf")).otherwise(F.col("leaf") * FAN + below)).drop("axis", "cuts")

    def update(self, versions: DataFrame, ended: DataFrame, forget: int = 0) -> int:
        """Adds ``versions`` and ends older ones; returns the number of leaves written.

        ``versions`` has ``id``, ``version``, ``vector`` and the times ``_from`` and ``_to``.  ``ended`` has an ``id`` and
        the time ``end`` at which all its versions from before stop.  Entries that ended by the time ``forget`` go when
        their leaf is written.  Repeating an update changes nothing.
        """
        if versions.isEmpty() and not self.store.exists(f"{self.name}_axes"):
            return 0
        axes, cuts = self._axes(versions), self.cuts().checkpoint(eager=True)
        dim = len(axes[0])
        units = knn._placed(knn._prepare(versions.withColumn("key", F.struct("id", "version", "_from", "_to")), "key", "vector", "cosine", dim), axes)
        new = units.select("_id.id", "_id.version", "_vec", "_at", "_id._from", "_id._to", F.lit(1).cast("long").alias("leaf"))
        deepest = cuts.agg(F.max("leaf")).first()[0]
        for _ in range(_depth(deepest) + 1 if deepest else 0):
            new = self._down(new, cuts)
        new = new.checkpoint(eager=True)
        old = self.entries()
        changed = old.join(ended, "id").where((F.col("_from") < F.col("end")) & (F.col("_to") > F.col("end"))
                                              | (F.col("_from") >= F.col("end"))).select("leaf")
        touched = changed.union(new.select("leaf")).distinct().checkpoint(eager=True)
        kept = (old.join(touched, "leaf", "left_semi").join(ended, "id", "left").where(F.col("end").isNull() | (F.col("_from") < F.col("end")))
                .withColumn("_to", F.least("_to", F.coalesce("end", F.lit(OPEN)))).where(F.col("_to") > forget))
        rows = kept.select(*new.columns).union(new).checkpoint(eager=True)
        while True:  # cut leaves that are too large, unless all their vectors are alike
            full = rows.groupBy("leaf").agg(F.count("*").alias("n"), F.array_max(F.array(*[F.struct(
                (F.max(F.col("_at")[i]) - F.min(F.col("_at")[i])).alias("width"), F.lit(i).alias("axis"),
                F.percentile_approx(F.col("_at")[i], [j / FAN for j in range(1, FAN)]).alias("cuts")) for i in range(len(axes))])).alias("by"))
            full = full.where((F.col("n") > self.leaf_rows) & (F.col("by.width") > 0)).select("leaf", "by.axis", "by.cuts").checkpoint(eager=True)
            if full.isEmpty():
                break
            cuts, rows = cuts.union(full), self._down(rows, full).select(*rows.columns).checkpoint(eager=True)
        boxes = rows.groupBy("leaf").agg(F.array(*[F.min(F.col("_at")[i]) for i in range(len(axes))]).alias("_low"),
                                         F.array(*[F.max(F.col("_at")[i]) for i in range(len(axes))]).alias("_high"))
        leaves = self.leaves().join(touched, "leaf", "left_anti").unionByName(boxes).checkpoint(eager=True)
        cuts = cuts.checkpoint(eager=True)
        self.store.overwrite_partitions(f"{self.name}_entries", rows.repartition("leaf"), ["leaf"])
        self.store.overwrite(f"{self.name}_cuts", cuts, "Inner nodes of the neighbour index")
        self.store.overwrite(f"{self.name}_leaves", leaves, "Leaves of the neighbour index")
        return rows.select("leaf").distinct().count()

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Exactly the k entries with the highest cosine at each query's moment: (q_id, rank, n_id, score).

        ``queries`` has ``id``, ``vector`` and the moment ``at``.  Cosines are rounded to 9 decimals, ties go to the
        smaller id.  At most one version of an id holds at any moment.
        """
        if not self.store.exists(f"{self.name}_leaves"):
            return self.store.spark.createDataFrame([], "q_id string, rank int, n_id string, score double")
        axes = self._axes(queries)
        points = knn._placed(knn._prepare(queries.withColumn("key", F.struct("id", "at")), "key", "vector", "cosine", len(axes[0])), axes)
        points = points.select(F.col("_id.id").alias("_id"), "_vec", "_at", F.col("_id.at").alias("_from"), F.col("_id.at").alias("_to"))
        return knn._search_tree(_StoredTree(self, len(axes)), points, k, "cosine", None, same=False, decimals=9)


class _StoredTree(knn._Tree):
    """The leaves of a stored index as the blocks of a search."""

    def __init__(self, index: VectorIndex, axes: int):
        self.axes = range(axes)
        self.block_size = index.leaf_rows
        self.targets = index.entries().select(F.col("id").alias("_id"), "_vec", "_from", "_to", F.col("leaf").cast("long").alias("_block"))
        self.boxes = knn._boxes(index.leaves().withColumnRenamed("leaf", "_block"))
