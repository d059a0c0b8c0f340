"""One defect classifier per device, trained for the whole fleet at once.

Every device gets a decision tree of its own over the sensor measures.  All
trees grow together, level by level: each level is one grouped histogram of
(device, tree node, measure, value bin), from which every node picks its
split.  Histograms are combined per task, so a device with a large share of
the rows costs no more than others after that, and no device's rows are ever
gathered in one place.

Defects are rare, so a leaf predicts one not by majority but from the share of
defects on that gives the device's training rows the best F1.  Always
predicting a defect is among the choices, hence never better.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.ml.features import MEASURES
from fleetspark.operators import sequence
from fleetspark.operators.reports import binary_scores
from fleetspark.sources.store import Store

DEPTH = 5
BINS = 32
LEAST_ROWS = 5  # on each side of a split
MODELS, INPUTS, METRICS = "device_models", "device_model_inputs", "device_model_metrics"
SPLITS = "map<int,struct<input:int,edge:double>>"


def split_by_device(rows: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Adds ``train``: true for the first floor(fraction x n) rows of each device in time order."""
    placed = sequence.with_positions(rows, ["device_id"], ["timestamp", "reading_id", "defect"], sequence.hour_chunk(), total_col="_n")
    return placed.withColumn("train", F.col("_pos") < F.floor(F.col("_n") * fraction)).drop("_pos", "_n")


def _leaf(splits: Column, values: Column, depth: int) -> Column:
    """The node in which a row ends: children of node k are 2k (up to the split's edge) and 2k + 1."""
    def down(node, _):
        split = splits[node]
        return F.when(split.isNull(), node).otherwise(2 * node + (values[split["input"]] > split["edge"]).cast("int"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(1), down)


def _best_splits(rows: DataFrame, inputs: int) -> DataFrame:
    """The split of each (device_id, node) that separates the classes best by Gini impurity: ``input`` and ``edge``."""
    value = [F.col("values")[i] for i in range(inputs)]
    ranges = rows.groupBy("device_id", "node").agg(
        F.array(*[F.min(v) for v in value]).alias("low"), F.array(*[F.max(v) for v in value]).alias("high"))
    spread = F.transform("values", lambda v, i: F.struct(
        i.alias("input"), v.alias("value"), F.least(F.floor(F.try_divide(
            (v - F.col("low")[i]) * BINS, F.col("high")[i] - F.col("low")[i])), F.lit(BINS - 1)).alias("bin")))
    bins = (rows.join(ranges, ["device_id", "node"]).select("device_id", "node", "defect", F.explode(spread).alias("at"))
            .where(F.col("at.bin").isNotNull())  # a measure with one value splits nothing
            .groupBy("device_id", "node", "at.input", "at.bin")
            .agg(F.count("*").alias("n"), F.sum("defect").alias("d"), F.max("at.value").alias("edge")))
    every = Window.partitionBy("device_id", "node", "input")
    upto = every.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    sums = bins.select("device_id", "node", "input", F.max("edge").over(upto).alias("edge"),
                       F.sum("n").over(upto).alias("n"), F.sum("d").over(upto).alias("d"),
                       F.sum("n").over(every).alias("all_n"), F.sum("d").over(every).alias("all_d"))

    def impurity(n: Column, d: Column) -> Column:
        return d * (n - d) / n

    rest = F.col("all_n") - F.col("n"), F.col("all_d") - F.col("d")
    cuts = sums.where((F.col("n") >= LEAST_ROWS) & (rest[0] >= LEAST_ROWS)).withColumn(
        "gain", impurity(F.col("all_n"), F.col("all_d")) - impurity(F.col("n"), F.col("d")) - impurity(*rest))
    return cuts.where("gain > 1e-9").groupBy("device_id", "node").agg(F.min_by(
        F.struct("input", "edge"), F.struct(-F.col("gain"), "input", "edge")).alias("split"))


def train_device_models(store: Store, rows: DataFrame, inputs: list[str] | None = None, depth: int = DEPTH) -> DataFrame:
    """Trains and saves a tree for every device whose rows hold both classes; returns the saved models.

    ``rows`` has ``device_id``, ``defect`` (0 or 1) and the inputs as non-NULL doubles.  A model is one row:
    ``device_id``, its ``splits`` by node, and the leaves that predict a defect.
    """
    inputs = inputs or MEASURES
    both = rows.groupBy("device_id").agg(F.min("defect").alias("a"), F.max("defect").alias("b")).where("a < b").select("device_id")
    rows = rows.join(both, "device_id", "left_semi").select("device_id", "defect", F.array(*inputs).alias("values")).checkpoint(eager=True)
    models = both.select("device_id", F.map_from_arrays(F.array(), F.array()).cast(SPLITS).alias("splits"))
    for level in range(depth):
        open_rows = rows.join(models, "device_id").withColumn("node", _leaf(F.col("splits"), F.col("values"), level) if level else F.lit(1))
        found = _best_splits(open_rows.where(F.col("node") >= 2 ** level).drop("splits"), len(inputs))
        found = found.groupBy("device_id").agg(F.map_from_entries(F.collect_list(F.struct("node", "split"))).alias("new"))
        models = models.join(found, "device_id", "left").select("device_id", F.coalesce(
            F.map_concat("splits", "new"), "splits").alias("splits")).checkpoint(eager=True)
    leaves = (rows.join(models, "device_id").groupBy("device_id", _leaf(F.col("splits"), F.col("values"), depth).alias("node"))
              .agg(F.count("*").alias("n"), F.sum("defect").alias("d")).withColumn("share", F.col("d") / F.col("n")))
    device = Window.partitionBy("device_id")
    upto = device.orderBy(F.desc("share")).rangeBetween(Window.unboundedPreceding, 0)
    leaves = leaves.withColumn("f1", 2 * F.sum("d").over(upto) / (F.sum("n").over(upto) + F.sum("d").over(device)))
    leaves = leaves.withColumn("least", F.max_by("share", F.struct("f1", "share")).over(device))
    defects = leaves.where("share >= least").groupBy("device_id").agg(F.sort_array(F.collect_list("node")).alias("defect_leaves"))
    types = dict(rows.select(*[F.col("values")[i].alias(c) for i, c in enumerate(inputs)]).dtypes)
    store.overwrite(INPUTS, store.spark.createDataFrame([(i, c, types[c]) for i, c in enumerate(inputs)], "position int, name string, type string"),
                    "Inputs of the device classifiers, in order")
    return store.overwrite(MODELS, models.join(defects, "device_id"), "One defect classifier per device")


def predict_by_device(store: Store, rows: DataFrame) -> DataFrame:
    """Adds ``prediction`` (0 or 1) by the saved model of each row's device; NULL for devices without one."""
    inputs = [r["name"] for r in store.table(INPUTS).orderBy("position").collect()]
    scored = rows.join(store.table(MODELS), "device_id", "left").withColumn(
        "prediction", F.array_contains("defect_leaves", _leaf(F.col("splits"), F.array(*inputs), DEPTH)).cast("int"))
    return scored.drop("splits", "defect_leaves")


def evaluate_device_models(store: Store, rows: DataFrame) -> DataFrame:
    """Hold-out quality of each device's saved model, logged in the store; ``rows`` come from ``split_by_device``."""
    def counts(part: str, chosen: Column) -> list[Column]:
        label, guess = F.col("defect") == 1, F.col("prediction") == 1
        return [F.count_if(chosen & c).alias(f"{part}_{n}") for n, c in (
            ("rows", F.lit(True)), ("defects", label), ("tp", label & guess), ("fp", ~label & guess), ("fn", label & ~guess))]

    per_device = predict_by_device(store, rows).groupBy("device_id").agg(
        F.count("prediction").alias("scored"), *counts("train", F.col("train")), *counts("test", ~F.col("train")))
    trained = F.col("scored") > 0
    scores = {part: dict(zip(("recall", "f1"), binary_scores(f"{part}_tp", f"{part}_fp", f"{part}_fn"), strict=False)) for part in ("train", "test")}
    report = per_device.select(
        "device_id", "train_rows", "test_rows", "train_defects", trained.alias("trained"),
        *[F.when(trained, scores[part][name]).alias(f"{part}_{name}") for part, name in (("train", "f1"), ("test", "f1"), ("test", "recall"))])
    return store.overwrite(METRICS, report, "Quality of the device classifiers on their training and hold-out rows")
