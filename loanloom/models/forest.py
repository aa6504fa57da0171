"""Distributed random forest, trained with MLlib on small datasets and with ``growing`` otherwise.

The MLlib path trains classification trees with the regressor. For a 0/1 label, the variance is half
the Gini impurity and a leaf's mean is its probability, so the splits and votes are the same. The
classifier would also merge sibling leaves with the same majority class, which for a rare label
discards most of the information about probabilities below 0.5.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit

from loanloom.models.groves import Subforest
from loanloom.models.growing import train_subforests
from loanloom.models.trees import to_matrix, broadcast_trees
from loanloom.models.voting import load_ensemble
from loanloom.operators import sizing
from loanloom.operators.encoding import MAX_LEVELS
from loanloom.operators.splitting import stratified_sample
from loanloom.schemas import LABEL, ROW_IDS
from loanloom.session import run_concurrently
from loanloom.sources.storage import get_shared_folder

ROWS_PER_PARTITION = 250_000
MAX_DEPTH = 30

# MLlib builds every node on the driver; above this row count the trees have too many nodes.
MLLIB_ROWS = 50_000

# A node uses about 250 bytes of driver heap in training; the rest is headroom for other work.
HEAP_BYTES_PER_NODE = 700

# Approximate nodes per minority-class row in a fully grown tree, assuming random labels.
_NODES_PER_MINORITY_ROW = 3

# Ensures that fits which could each exhaust the driver heap run one at a time.
_large_fit_lock = Lock()


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for bootstrapped Gini trees that try floor(sqrt(n)) of n features per split.

    By default, trees grow until their leaves are pure, up to MLlib's maximum depth, regardless of
    data size. Tree size increases with the row count and every scoring task holds the forest in
    memory, so training uses a stratified sample of at most ``max_fit_rows`` train rows. Splitting,
    scaling and scoring always cover all rows. ``groves`` is the number of separately trained
    subforests. Fitting fails if the categories have more than ``max_levels`` values.
    """

    trees: int = 100
    max_depth: int = MAX_DEPTH
    max_bins: int = 64
    min_leaf_rows: int = 1
    seed: int = 42
    max_fit_rows: int = 1_000_000
    groves: int = 8
    max_levels: int = MAX_LEVELS


@dataclass(frozen=True)
class Forest:
    """A random forest stored as the node tables of several subforests that vote as one ensemble.

    The node tables are scratch tables, so a forest is only valid in the scope that created it.
    """

    groves: Sequence[Subforest]

    @property
    def tree_count(self) -> int:
        return sum(subforest.getNumTrees() for subforest in self.groves)

    @property
    def feature_count(self) -> int:
        return self.groves[0].numFeatures

    @property
    def nodes(self) -> DataFrame:
        """One row per node; ``grove`` and ``treeID`` identify its tree."""
        node_dfs = (
            subforest.nodes.select(lit(i).alias("grove"), "treeID", "nodeData.*")
            for i, subforest in enumerate(self.groves)
        )
        return reduce(DataFrame.union, node_dfs)

    @cached_property
    def packed(self) -> list[Broadcast]:
        """The trees packed for scoring tasks, broadcast once and reused across scoring calls."""

        def broadcast_subforest(subforest: Subforest) -> Broadcast:
            return broadcast_trees(subforest.nodes, subforest.files)

        return run_concurrently(
            self.groves[0].nodes.sparkSession,
            broadcast_subforest,
            self.groves,
            at_once=2,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Score ``features``, adding the mean ``probability`` of label 1 and the ``prediction``."""
        broadcasts = self.packed
        feature_count = self.feature_count

        @arrow_udf("double")
        def votes(features: pa.Array) -> pa.Array:
            return pa.array(
                load_ensemble(broadcasts, feature_count).votes(
                    to_matrix(features, feature_count)
                )
            )

        # Round so that floating-point error cannot push a tied vote above 0.5.
        probability = F.round(votes(model_input()) / self.tree_count, 12)
        return with_prediction(df.withColumn("probability", probability))

    def base_rate(self) -> float:
        """Return the fraction of label 1 at the root node, averaged over all trees."""
        roots = self.nodes.where("id = 0").select("prediction").collect()
        return math.fsum(value for (value,) in roots) / len(roots)

    def importances(self) -> list[float]:
        """Return each feature's share of the impurity decrease, averaged over trees with splits."""
        tree_total = F.sum("decrease").over(Window.partitionBy("grove", "treeID"))
        shares_df = (
            self.nodes.where("leftChild >= 0")
            .groupBy("grove", "treeID", col("split.featureIndex").alias("feature"))
            .agg(expr("sum(gain * impurityStats[0]) AS decrease"))
            .withColumn("share", col("decrease") / tree_total)
            .groupBy("feature")
            .agg(F.sum("share"))
        )
        shares = np.zeros(self.feature_count)
        for feature, share in shares_df.collect():
            shares[feature] = share
        return (shares / (shares.sum() or 1)).tolist()

    def save(self, spark: SparkSession, folder: str) -> list[str]:
        """Overwrite one ``grove-<n>`` folder per subforest and return the ids ``load`` needs."""

        def save_subforest(i: int) -> None:
            self.groves[i].store(spark, subforest_path(folder, i))

        run_concurrently(spark, save_subforest, range(len(self.groves)))
        return [subforest.uid for subforest in self.groves]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, subforest_ids: Sequence[str]
    ) -> Forest:
        def load_subforest(i: int) -> Subforest:
            return Subforest.restore(spark, subforest_path(folder, i), subforest_ids[i])

        return cls(run_concurrently(spark, load_subforest, range(len(subforest_ids))))


def fit_forest(
    train_df: DataFrame,
    feature_count: int,
    settings: ForestSettings = ForestSettings(),
    id_columns: Sequence[str] = ROW_IDS,
) -> Forest:
    """Train on the ``features`` array and label of up to ``max_fit_rows`` rows of ``train_df``."""
    return fit_forests(train_df, feature_count, [settings], id_columns)[0]


def fit_forests(
    train_df: DataFrame,
    feature_count: int,
    variants: Sequence[ForestSettings],
    id_columns: Sequence[str] = ROW_IDS,
) -> list[Forest]:
    """Like ``fit_forest``, but fit several tree counts and depths, sharing the common work.

    MLlib seeds its sampling per partition. To make the forest reproducible on any cluster, rows
    are partitioned and sorted by id, and the partition count depends only on the row count.
    """
    spark = train_df.sparkSession
    settings = variants[0]
    if (
        len({replace(variant, trees=1, max_depth=1, groves=1) for variant in variants})
        > 1
    ):
        raise ValueError(
            "Forests fitted together may differ only in trees, depth and groves"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    num_rows, num_positives = train_df.selectExpr(
        "count(*)", f"count_if({LABEL} = 1)"
    ).first()
    minority_fraction = min(num_positives, num_rows - num_positives) / max(num_rows, 1)
    if num_rows > settings.max_fit_rows:
        num_rows = settings.max_fit_rows
        train_df = stratified_sample(train_df, num_rows, id_columns, settings.seed + 1)
    forests = [Forest(plan_subforests(feature_count, variant)) for variant in variants]
    if num_rows > MLLIB_ROWS and all(
        0 < variant.max_depth <= MAX_DEPTH for variant in variants
    ):
        label = col(LABEL).cast("int").alias("label")
        examples_df = train_df.select(label, model_input().alias("features"))
        subforests = [subforest for forest in forests for subforest in forest.groves]
        train_subforests(subforests, examples_df, num_rows, feature_count)
        return forests
    vector = array_to_vector(model_input())
    examples_df = (
        train_df.repartition(num_training_partitions(num_rows), *id_columns)
        .sortWithinPartitions(*id_columns)
        .select(
            col(LABEL).cast("double").alias("label"),
            vector.alias("_vector", metadata={"ml_attr": {"num_attrs": feature_count}}),
        )
        .persist()
    )
    try:
        for forest in forests:
            _fit_subforests(forest.groves, examples_df, num_rows, minority_fraction)
    finally:
        examples_df.unpersist()
    return forests


def plan_subforests(feature_count: int, settings: ForestSettings) -> list[Subforest]:
    """Create a forest's unfitted subforests, each with its own parameters and seed."""
    num_subforests = min(settings.groves, settings.trees)
    rng = random.Random(settings.seed)
    return [
        Subforest(
            featuresCol="_vector",
            numTrees=len(range(i, settings.trees, num_subforests)),
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            minInstancesPerNode=settings.min_leaf_rows,
            featureSubsetStrategy=str(math.isqrt(feature_count)),
            seed=rng.getrandbits(62),
            cacheNodeIds=True,
        )
        for i in range(num_subforests)
    ]


def num_training_partitions(num_rows: int) -> int:
    return num_rows // ROWS_PER_PARTITION + 1


def with_prediction(df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column that is 1 (severe delay) where ``probability`` exceeds 0.5."""
    return df.withColumn("prediction", expr("int(probability > 0.5)"))


def subforest_path(folder: str, index: int) -> str:
    return f"{folder}/grove-{index}"


def model_input() -> Column:
    """Cast ``features`` to float32 to mask summation-order noise in the fitted means."""
    return col("features").cast("array<float>")


def _fit_subforests(
    subforests: Sequence[Subforest],
    examples_df: DataFrame,
    num_rows: int,
    minority_fraction: float,
) -> None:
    """Fit subforests concurrently, limited by driver memory and cluster parallelism.

    MLlib trains level by level, and the cluster is idle while a single thread assembles each level;
    concurrent fits use that idle time. The first wave is sized for the worst-case node count, and
    its actual node counts set the concurrency for the rest. Fit order does not affect the trees.
    """
    spark = examples_df.sparkSession
    first = subforests[0]
    node_budget = sizing.driver_heap_bytes(spark) // HEAP_BYTES_PER_NODE
    max_concurrency = math.ceil(
        3 * sizing.get_default_parallelism(spark) / num_training_partitions(num_rows)
    )
    nodes_per_tree = min(
        _NODES_PER_MINORITY_ROW * minority_fraction * num_rows + 1,
        2 ** (first.getMaxDepth() + 1),
    )
    worst_case_nodes = first.getNumTrees() * math.ceil(nodes_per_tree)

    def get_concurrency(num_pending: int, nodes_per_subforest: int) -> int:
        num_waves = math.ceil(
            num_pending
            / max(1, min(node_budget // nodes_per_subforest, max_concurrency))
        )
        return math.ceil(num_pending / num_waves)

    def fit_subforest(subforest: Subforest) -> int:
        return subforest.grow(examples_df)

    with (
        _large_fit_lock
        if worst_case_nodes * len(subforests) > node_budget / 2
        else nullcontext()
    ):
        first_wave_size = get_concurrency(len(subforests), worst_case_nodes)
        node_counts = run_concurrently(
            spark, fit_subforest, subforests[:first_wave_size], first_wave_size
        )
        if remaining := subforests[first_wave_size:]:
            run_concurrently(
                spark,
                fit_subforest,
                remaining,
                get_concurrency(len(remaining), max(node_counts)),
            )
