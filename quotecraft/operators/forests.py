"""Random forests grown level by level from class counts.

The rows are coded once: every number becomes the place of its value among at
most ``MAX_BINS`` ranges, and the codes are stored in blocks of rows. For each
level of the trees, the tasks draw every tree's bootstrap rows from each of their blocks,
send them down the trees grown so far and count the classes per open node,
tested column and code. The counts are added up per tree, where the best splits
are found. Only those reach the driver, so what it holds depends on the
number of trees and not on the rows.

Rows are scored by ``forest_votes``, which sends whole columns down each tree at
once. A Spark ML forest of the same trees, which explains and saves as any other,
is built when it is first used.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotecraft.session import scratch_dir, stored

MAX_DEPTH, MAX_BINS = 5, 32
BLOCK_ROWS = 65_536
#: Label of rows that an option's forest does not learn from.
NO_CLASS = 255
#: Tasks per core that a level is cut into when there are few rows.
TASKS_PER_CORE = 2
#: Trees whose counts leave a task together.
TREES_SENT = 100

NODE = ("id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", "split")
SPLITS = "tree int, node int, counts array<long>, feature int, cut int, gain double, left array<long>"


@dataclass(frozen=True)
class ForestRows:
    """Coded training rows in stored blocks.

    Features are the numbers, then one 0/1 slot per category. ``cuts`` holds
    each number's thresholds; ``sizes`` the codes of each number and, last,
    of the category, whose highest code has no slot.
    """

    blocks: DataFrame
    n_blocks: int
    n_rows: int
    cuts: list[np.ndarray]
    sizes: list[int]
    labels: tuple[str, ...]

    @property
    def n_features(self) -> int:
        return len(self.cuts) + self.sizes[-1] - 1


def thresholds(rows: DataFrame, numbers: Sequence[str]) -> list[np.ndarray]:
    """Per number, the middles between its values or, if there are more than ``MAX_BINS``, its quantiles."""
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("v")) for i, c in enumerate(numbers)]))
    values = rows.select(pairs.alias("p")).select("p.i", "p.v").distinct()
    few = values.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("i"))).where(F.col("n") <= MAX_BINS)
    found: dict[int, list[float]] = {}
    for r in few.collect():
        found.setdefault(r["i"], []).append(r["v"])
    cuts = {i: np.sort(v) for i, v in found.items()}
    cuts = {i: (v[1:] + v[:-1]) / 2 for i, v in cuts.items()}
    many = [i for i in range(len(numbers)) if i not in cuts]
    if many:
        shares = [k / MAX_BINS for k in range(1, MAX_BINS)]
        # One task merges the summaries of all partitions, so there is one per core.
        few_parts = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
        quantiles = few_parts.agg(*[F.percentile_approx(numbers[i], shares, 10_000) for i in many]).first()
        # The highest value separates nothing.
        cuts |= {i: np.unique(np.array(q or [], float)) for i, q in zip(many, quantiles)}
    return [cuts[i] for i in range(len(numbers))]


def _coded(cuts: list[np.ndarray], n_labels: int):
    """Blocks of rows: the codes of all columns, then the labels, column by column."""

    def block(number: int, table: pa.Table) -> pa.RecordBatch:
        columns = [c.to_numpy() for c in table.columns]
        if any(c.null_count for c in table.columns[: len(cuts) + 1]):
            raise ValueError("forests cannot learn from rows with a missing feature")
        codes = [np.searchsorted(cut, c, side="left") for cut, c in zip(cuts, columns)] + [columns[len(cuts)]]
        labels = [np.where(np.isnan(c), NO_CLASS, c) for c in columns[len(cuts) + 1 :]]
        data = np.stack(codes).astype(np.uint16).tobytes(), np.stack(labels).astype(np.uint8).tobytes()
        return pa.record_batch({"block": pa.array([number], pa.int64()), "codes": [data[0]], "labels": [data[1]]})

    def read(batches):
        number, waiting, n = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                table = pa.Table.from_batches(waiting)
                whole = n - n % BLOCK_ROWS
                for start in range(0, whole, BLOCK_ROWS):
                    yield block(number, table.slice(start, BLOCK_ROWS))
                    number += 1
                waiting, n = table.slice(whole).to_batches(), n - whole
        if n:
            yield block(number, pa.Table.from_batches(waiting))

    return read


def forest_rows(df: DataFrame, numbers: Sequence[str], category: str, n_categories: int, labels: Sequence[str]) -> ForestRows:
    """Code and store the rows of ``df`` for forests on ``numbers`` and the categories.

    ``category`` is numbered from 0; ``n_categories`` stands for any unknown one.
    ``labels`` are columns with class numbers; rows without one are left out for that label.
    """
    columns = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(numbers)]
    targets = [F.col(c).cast("double").alias(f"y{i}") for i, c in enumerate(labels)]
    rows = df.select(*columns, F.col(category).cast("double").alias("category"), *targets).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cuts = thresholds(rows, [f"x{i}" for i in range(len(numbers))])
        coded = rows.mapInArrow(_coded(cuts, len(labels)), "block long, codes binary, labels binary")
        # Blocks are spread, as their number per task depends on the rows' layout.
        blocks = stored(coded.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "forest_rows")
    finally:
        rows.unpersist()
    n_blocks, n_labels = blocks.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("labels")), F.lit(0))).first()
    return ForestRows(blocks, n_blocks, n_labels // len(labels), cuts, [*[len(c) + 1 for c in cuts], n_categories + 1], tuple(labels))


def _places(codes: np.ndarray, tests: np.ndarray, classes: int, level: int, passed: dict[tuple[int, int], np.ndarray]) -> np.ndarray:
    """The place of every row's node in a level; ``tests`` holds each node's feature and cut, feature -1 for leaves.

    Rows of leaves further up get a place that no open node has. ``passed``
    keeps which rows go right at a test, one bit each, for all trees.
    """
    n, category = codes.shape[1], len(codes) - 1

    def right(node: int) -> np.ndarray:
        feature, cut = test = tuple(tests[node].tolist())
        if test not in passed:
            if feature < 0:
                rows = np.zeros(n, bool)
            elif feature < category:
                rows = codes[feature] >= (cut + 1) * classes
            else:
                rows = codes[category] // classes == feature - category
            passed[test] = np.packbits(rows)
        return passed[test]

    def turns(node: int, levels: int) -> np.ndarray:
        """Which rows go right that many levels below a node."""
        if not levels:
            return right(node)
        left, other = turns(2 * node + 1, levels - 1), turns(2 * node + 2, levels - 1)
        return left ^ (left ^ other) & right(node)

    places = np.zeros(n, np.uint8)
    for above in range(level):
        places = places << 1 | np.unpackbits(turns(0, above), count=n)
    return places


def _columns_tested(features: np.ndarray, category: int) -> list[int]:
    """The coded columns that hold a node's features; all slots are in the last one."""
    return sorted({min(f, category) for f in features.tolist()})


def _tree_counts(
    codes: np.ndarray, rows: np.ndarray, times: np.ndarray, sizes: list[int], classes: int, tests: np.ndarray,
    asked: dict[int, np.ndarray], level: int, passed: dict[tuple[int, int], np.ndarray] | None = None,
) -> np.ndarray:
    """The classes of a tree's rows in its open nodes by tested column and code, one after the other.

    ``codes`` hold column code and class in one number. The tree drew ``rows``, each as often as ``times`` says.
    ``passed`` is kept from tree to tree while the codes are the same.
    """
    ends = [len(rows)]
    if level:
        # Places are known to lie within the arrays, and clipping is faster than a check of each.
        places = _places(codes, tests, classes, level, {} if passed is None else passed).take(rows, mode="clip")
        rows = rows.take(np.argsort(places, kind="stable"), mode="clip")
        ends = np.cumsum(np.bincount(places, minlength=2**level)).tolist()
    drawn = times.take(rows, mode="clip").astype(np.float64)
    counts = []
    for node, features in asked.items():
        at = node + 1 - 2**level
        own = slice(ends[at - 1] if at else 0, ends[at])
        inside, weights = rows[own], drawn[own]
        for c in _columns_tested(features, len(codes) - 1):
            counts.append(np.bincount(codes[c].take(inside, mode="clip"), weights, sizes[c] * classes))
    # Sums of whole numbers, which doubles hold exactly.
    return np.concatenate(counts).astype(np.int64)


def _counted(sizes: list[int], forests: list[tuple[int, int]], num_trees: int, seed: int, tests: np.ndarray, asked: dict[int, dict[int, np.ndarray]], level: int):
    """Counts of all trees over the blocks of a task. ``forests`` holds each one's label and number of classes."""

    totals: dict[int, np.ndarray] = {}

    def add(part: int, parts: int, blocks: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
        codes, labels = (np.concatenate(c, axis=1) for c in list(zip(*blocks))[1:])
        ends = np.cumsum([b.shape[1] for _, b, _ in blocks])[:-1]
        # Forests with equally many rows in each block draw the same places.
        draws: dict[tuple[tuple[int, ...], int], tuple[np.ndarray, np.ndarray]] = {}
        for i, (label, classes) in enumerate(forests):
            has_class = labels[label] != NO_CLASS
            known = np.flatnonzero(has_class)
            if not len(known):
                continue
            sizes_known = tuple(int(np.count_nonzero(k)) for k in np.split(has_class, ends))
            # Columns stay contiguous, as rows are taken from one column at a time.
            own = codes.take(known, axis=1).astype(np.int64) * classes + labels[label].take(known)
            passed: dict[tuple[int, int], np.ndarray] = {}
            for tree in range(part, num_trees, parts):
                at = i * num_trees + tree
                if at not in asked:
                    continue
                if (sizes_known, tree) not in draws:
                    drawn = [
                        np.bincount(np.random.default_rng([seed, number, tree]).integers(0, n, n), minlength=n)
                        for (number, _, _), n in zip(blocks, sizes_known) if n
                    ]
                    times = np.concatenate(drawn)
                    draws[sizes_known, tree] = np.flatnonzero(times > 0), times.astype(np.min_scalar_type(times.max()))
                counts = _tree_counts(own, *draws[sizes_known, tree], sizes, classes, tests[at], asked[at], level, passed)
                totals[at] = totals[at] + counts if at in totals else counts

    def read(batches):
        # Small blocks are counted together, since every count has a fixed cost.
        waiting, n, trees = [], 0, None
        for batch in batches:
            for number, codes, labels, *own_trees in zip(*(c.to_pylist() for c in batch.columns)):
                codes = np.frombuffer(codes, np.uint16).reshape(len(sizes), -1)
                labels = np.frombuffer(labels, np.uint8).reshape(-1, codes.shape[1])
                if waiting and (own_trees != trees or n >= BLOCK_ROWS):
                    add(*trees, waiting)
                    waiting, n = [], 0
                waiting.append((number, codes, labels))
                n, trees = n + codes.shape[1], own_trees
        if waiting:
            add(*trees, waiting)
        for some in range(0, len(totals), TREES_SENT):
            trees = list(totals)[some : some + TREES_SENT]
            yield pa.record_batch({"tree": pa.array(trees, pa.int32()), "counts": pa.array([totals[t].tobytes() for t in trees], pa.binary())})

    return read


def _gini(counts: np.ndarray) -> np.ndarray:
    """Gini impurity of class counts in the last axis."""
    n = np.maximum(counts.sum(-1), 1)
    return 1.0 - ((counts / n[..., None]) ** 2).sum(-1)


def best_split(counts: list[np.ndarray], columns: list[int], features: np.ndarray, category: int):
    """The split with the highest gain: feature, cut, gain and the classes on its left; feature -1 if none gains."""
    total = counts[0].sum(0)
    lefts, names = [], []
    for column, count in zip(columns, counts):
        if column < category:
            lefts.append(np.cumsum(count, 0)[:-1])
            names += [(column, cut) for cut in range(len(count) - 1)]
        else:
            slots = np.sort(features[features >= category])
            lefts.append(total - count[slots - category])
            names += [(int(f), 0) for f in slots]
    left = np.concatenate(lefts)
    right, n = total - left, total.sum()
    share = left.sum(1) / max(n, 1)
    gain = _gini(total) - share * _gini(left) - (1 - share) * _gini(right)
    gain[(share == 0) | (share == 1)] = 0
    at = int(gain.argmax()) if len(gain) else -1
    if at < 0 or gain[at] <= 1e-12:
        return -1, 0, 0.0, total
    return *names[at], float(gain[at]), left[at]


def _splits(sizes: list[int], forests: list[tuple[int, int]], num_trees: int, asked: dict[int, dict[int, np.ndarray]]):
    """Adds up the counts of a tree and splits its open nodes."""
    category = len(sizes) - 1

    def split(table: pa.Table) -> pa.Table:
        tree = table.column("tree")[0].as_py()
        classes = forests[tree // num_trees][1]
        counts = sum(np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist()).reshape(-1, classes)
        rows, at = [], 0
        for node, features in asked[tree].items():
            columns = _columns_tested(features, category)
            ends = at + np.cumsum([sizes[c] for c in columns])
            own = np.split(counts[at : ends[-1]], ends[:-1] - at)
            at = ends[-1]
            feature, cut, gain, left = best_split(own, columns, features, category)
            rows.append((tree, node, own[0].sum(0), feature, cut, gain, left))
        long, whole = pa.list_(pa.int64()), pa.int32()
        kinds = [whole, whole, long, whole, whole, pa.float64(), long]
        names = [c.split()[0] for c in SPLITS.split(", ")]
        return pa.table({n: pa.array(list(v), t) for n, v, t in zip(names, zip(*rows), kinds)})

    return split


def fit_forest(rows: ForestRows, label: str, classes: int, num_trees: int = 200, seed: int = 12456) -> Forest:
    """A forest of Gini trees for one label: bootstrapped rows, and per node a new draw of the root of the number of features."""
    return fit_forests(rows, {label: classes}, num_trees, seed)[label]


def fit_forests(rows: ForestRows, classes: Mapping[str, int], num_trees: int = 200, seed: int = 12456) -> dict[str, Forest]:
    """A forest for each label with its number of classes. All grow together, so each level reads the rows once."""
    spark, labels = rows.blocks.sparkSession, list(classes)
    forests = [(rows.labels.index(label), classes[label]) for label in labels]
    drawn = rows.n_features if num_trees == 1 else math.ceil(math.sqrt(rows.n_features))
    nodes = 2 ** (MAX_DEPTH + 1) - 1
    tests = np.full((len(labels) * num_trees, nodes, 2), -1)
    gains = np.zeros((len(labels) * num_trees, nodes))
    counts = [np.zeros((num_trees, nodes, k), np.int64) for _, k in forests]
    tasks = spark.sparkContext.defaultParallelism
    # Every core gets equally many rows, but at least half a full block, and if those are too few a part of the trees.
    shares = max(1, min(rows.n_blocks, 2 * rows.n_rows // BLOCK_ROWS))
    if shares > tasks:
        shares = min(shares - shares % tasks, TASKS_PER_CORE * tasks)
    parts = min(num_trees, -(-TASKS_PER_CORE * tasks // shares))
    blocks = rows.blocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(parts).alias("parts"))
    # Ranges give every task equally many blocks, and each level reads them again.
    blocks = blocks.repartitionByRange(shares * parts, "part", "block").persist(StorageLevel.MEMORY_AND_DISK)
    rngs = [np.random.default_rng(seed) for _ in labels]
    grown = [(tree, 0) for tree in range(len(tests))]
    try:
        for level in range(MAX_DEPTH):
            asked: dict[int, dict[int, np.ndarray]] = {}
            for tree, node in sorted(grown):
                asked.setdefault(tree, {})[node] = rngs[tree // num_trees].permutation(rows.n_features)[:drawn]
            if not asked:
                break
            count = _counted(rows.sizes, forests, num_trees, seed, tests, asked, level)
            # Few bytes but much work per tree, so the number of tasks is given.
            counted = blocks.mapInArrow(count, "tree int, counts binary").repartition(tasks, "tree")
            grown = []
            for r in counted.groupBy("tree").applyInArrow(_splits(rows.sizes, forests, num_trees, asked), SPLITS).collect():
                tree, node = r["tree"], r["node"]
                own = counts[tree // num_trees][tree % num_trees]
                own[node] = r["counts"]
                if r["feature"] < 0:
                    continue
                tests[tree, node], gains[tree, node] = (r["feature"], r["cut"]), r["gain"]
                for child, n in ((2 * node + 1, np.array(r["left"])), (2 * node + 2, own[node] - r["left"])):
                    own[child] = n
                    if np.count_nonzero(n) > 1:
                        grown.append((tree, child))
    finally:
        blocks.unpersist()
    for label, own in zip(labels, counts):
        if not own[:, 0].any():
            raise ValueError(f"no rows with a class in {label}")

    def forest(i: int) -> Forest:
        trees = slice(i * num_trees, (i + 1) * num_trees)
        nodes = _nodes(rows, tests[trees], counts[i], gains[trees])
        return Forest([_Tree.of(tree) for tree in nodes], lambda: _as_model(rows, labels[i], nodes, seed))

    return {label: forest(i) for i, label in enumerate(labels)}


def _nodes(rows: ForestRows, tests: np.ndarray, counts: np.ndarray, gains: np.ndarray) -> list[list[dict]]:
    """Each tree's nodes as Spark ML saves them. Splits whose two leaves predict the same class are left out."""
    predicted, impurity, n = counts.argmax(-1), _gini(counts), counts.sum(-1)
    feature = tests[..., 0].copy()
    for node in range(2**MAX_DEPTH - 2, -1, -1):
        a, b = 2 * node + 1, 2 * node + 2
        feature[(feature[:, a] < 0) & (feature[:, b] < 0) & (predicted[:, a] == predicted[:, b]), node] = -1
    trees = []
    for tree in range(len(tests)):
        order = [0]
        for node in order:
            if feature[tree, node] >= 0:
                order += [2 * node + 1, 2 * node + 2]
        place = {node: i for i, node in enumerate(order)}
        nodes = []
        for node, i in place.items():
            f = int(feature[tree, node])
            cut = [] if f < 0 else [float(rows.cuts[f][tests[tree, node, 1]]) if f < len(rows.cuts) else 0.5]
            own = (i, float(predicted[tree, node]), float(impurity[tree, node]), counts[tree, node].astype(float).tolist(), int(n[tree, node]))
            ends = (float(gains[tree, node]), place[2 * node + 1], place[2 * node + 2]) if f >= 0 else (-1.0, -1, -1)
            test = dict(featureIndex=f, leftCategoriesOrThreshold=cut, numCategories=-1)
            nodes.append(dict(zip(NODE, (*own, *ends, test))))
        trees.append(nodes)
    return trees


def _as_model(rows: ForestRows, label: str, trees: list[list[dict]], seed: int) -> RandomForestClassificationModel:
    """The trees as a Spark ML model."""
    spark, num_trees = rows.blocks.sparkSession, len(trees)
    data = [(i, node) for i, nodes in enumerate(trees) for node in nodes]
    folder = scratch_dir(spark, "forest")
    whole, real = pa.int32(), pa.float64()
    split = pa.struct([("featureIndex", whole), ("leftCategoriesOrThreshold", pa.list_(real)), ("numCategories", whole)])
    node = [("id", whole), ("prediction", real), ("impurity", real), ("impurityStats", pa.list_(real)), ("rawCount", pa.int64())]
    node = pa.struct([*node, ("gain", real), ("leftChild", whole), ("rightChild", whole), ("split", split)])
    table = pa.table({"treeID": pa.array([d[0] for d in data], whole), "nodeData": pa.array([d[1] for d in data], node)})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{folder}/data")

    def described(kind: str, settings: dict, **more) -> str:
        settings |= dict(featuresCol="features", labelCol=label, impurity="gini", maxDepth=MAX_DEPTH, maxBins=MAX_BINS, seed=seed)
        name = f"org.apache.spark.ml.classification.{kind}ClassificationModel"
        head = {"class": name, "timestamp": 0, "sparkVersion": spark.version, "uid": f"{kind}_{uuid.uuid4().hex[:12]}"}
        columns = dict(predictionCol="prediction", probabilityCol="probability", rawPredictionCol="rawPrediction")
        return json.dumps(head | {"paramMap": settings, "defaultParamMap": columns} | more)

    sizes = dict(numFeatures=rows.n_features, numClasses=len(trees[0][0]["impurityStats"]))
    described_trees = [(t, described("DecisionTree", {}, **sizes), 1.0) for t in range(num_trees)]
    spark.createDataFrame(described_trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/treesMetadata")
    forest = described("RandomForest", {"numTrees": num_trees}, **sizes, numTrees=num_trees)
    spark.createDataFrame([(forest,)], "value string").coalesce(1).write.text(f"{folder}/metadata")
    # Loaded in the JVM, since the Python reader makes an object of every tree.
    loaded = spark.sparkContext._jvm.org.apache.spark.ml.classification.RandomForestClassificationModel.load(folder)
    return RandomForestClassificationModel(loaded)


@dataclass(frozen=True)
class _Tree:
    """Nodes of a tree by number: the feature tested (-1 in leaves), its threshold, both children and the shares of the classes."""

    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    shares: np.ndarray

    @classmethod
    def of(cls, nodes: Sequence[Mapping]) -> _Tree:
        """The tree with these nodes, as a forest saves them, in the order of their numbers."""
        cuts = [n["split"]["leftCategoriesOrThreshold"] for n in nodes]
        counts = np.array([n["impurityStats"] for n in nodes])
        feature = [n["split"]["featureIndex"] if n["leftChild"] >= 0 else -1 for n in nodes]
        children = ([n[c] for n in nodes] for c in ("leftChild", "rightChild"))
        return cls(feature, [c[0] if c else 0.0 for c in cuts], *children, counts / np.maximum(counts.sum(1, keepdims=True), 1))

    def leaves(self, tests: dict[tuple[int, float], np.ndarray], features: np.ndarray) -> np.ndarray:
        """The leaf of every row. ``tests`` keeps which rows are above a feature's threshold, for all trees."""
        number = np.min_scalar_type(len(self.feature)).type

        def below(node: int) -> np.ndarray | np.integer:
            feature = self.feature[node]
            if feature < 0:
                return number(node)
            test = feature, self.threshold[node]
            if test not in tests:
                tests[test] = (features[feature] > test[1]).view(np.uint8)
            left = below(self.left[node])
            return left + tests[test] * (below(self.right[node]) - left)

        with np.errstate(over="ignore"):
            return np.broadcast_to(below(0), features.shape[1])


class Forest:
    """The trees of a forest, and all that a Spark ML forest has, whose model is built at its first use."""

    def __init__(self, grown: list[_Tree], build: Callable[[], RandomForestClassificationModel]):
        self.grown, self._build = grown, build

    @cached_property
    def model(self) -> RandomForestClassificationModel:
        return self._build()

    def __getattr__(self, name: str):
        if name.startswith("_"):
            raise AttributeError(name)
        return getattr(self.model, name)


def saved_forest(spark: SparkSession, folder: str) -> Forest:
    """The forest that a Spark ML model saved in ``folder``."""
    trees: dict[int, list] = {}
    for r in spark.read.parquet(f"{folder}/data").select("treeID", "nodeData").orderBy("treeID", "nodeData.id").collect():
        trees.setdefault(r["treeID"], []).append(r["nodeData"])
    return Forest([_Tree.of(nodes) for nodes in trees.values()], lambda: RandomForestClassificationModel.load(folder))


def _trees(model: Forest | RandomForestClassificationModel) -> list[_Tree]:
    if isinstance(model, Forest):
        return model.grown
    spark = SparkSession.active()
    folder = scratch_dir(spark, "forest")
    model.write().save(folder)
    return saved_forest(spark, folder).grown


def forest_votes(models: Mapping[str, Forest | RandomForestClassificationModel], features: str = "features") -> dict[str, list[Column]]:
    """For each forest, the votes of its trees for every class, from the vector column ``features``.

    A tree votes with the shares of the classes in the row's leaf.
    """
    with ThreadPoolExecutor(len(models)) as pool:
        forests = list(pool.map(_trees, models.values()))
    ends = np.cumsum([0, *[f[0].shares.shape[1] for f in forests]]).tolist()

    def votes(rows: pd.Series) -> pd.DataFrame:
        columns, tests = np.ascontiguousarray(np.stack(rows.to_numpy()).T), {}
        found = []
        for trees in forests:
            own = np.zeros((len(rows), trees[0].shares.shape[1]))
            for tree in trees:
                own += tree.shares.take(tree.leaves(tests, columns), axis=0)
            found.append(own)
        return pd.DataFrame(np.concatenate(found, axis=1), columns=[f"v{i}" for i in range(ends[-1])])

    scored = F.pandas_udf(votes, ", ".join(f"v{i} double" for i in range(ends[-1])))(vector_to_array(features))
    return {name: [scored[f"v{i}"] for i in range(a, b)] for name, a, b in zip(models, ends, ends[1:])}
