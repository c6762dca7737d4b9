"""A single Spark ML random forest trained on a pooled dataset of any size."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, greatest, least, lit

from newsgauge.models.layout import repartition_for_training
from newsgauge.operators.reuse import cached
from newsgauge.operators.sizing import broadcast_aggregate_if_small
from newsgauge.settings import SEED

FOREST_PARTITIONS = 16


def predict_pooled(
    rows: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    trees: int,
    max_depth: int,
    seed: int = SEED,
    partitions: int = FOREST_PARTITIONS,
) -> DataFrame:
    """Fit a forest to ``y_real`` on the 'train' split and add ``y_pred`` to every row.

    ``y_pred`` is null if there is no training data. The model depends on ``seed``, ``partitions`` and
    the unique ``key``; see ``repartition_for_training``.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="_features")
    forest = RandomForestRegressor(
        featuresCol="_features", labelCol="y_real", predictionCol="y_pred", seed=seed
    )
    with cached(
        repartition_for_training(
            rows.filter("split = 'train'"), key, partitions
        ).select(*feature_cols, "y_real")
    ) as train_df:
        y_min, y_max = train_df.agg(F.min("y_real"), F.max("y_real")).first()
        if y_min is None:
            return rows.withColumn("y_pred", lit(None).cast("double"))
        model = (
            forest.setNumTrees(trees)
            .setMaxDepth(max_depth)
            .fit(assembler.transform(train_df))
        )
    # Clip predictions, since rounding error can push a mean of leaf means outside the target range.
    clipped = greatest(lit(y_min), least(lit(y_max), "y_pred"))
    return (
        model.transform(assembler.transform(rows))
        .withColumn("y_pred", clipped)
        .drop("_features")
    )


def with_target_encoding(rows: DataFrame, input_col: str, name: str) -> DataFrame:
    """Add the column ``name`` with each category's mean ``y_real`` over the 'train' split.

    Works for any cardinality, and trees split on the encoding as they would on the category itself.
    Unseen categories get the global mean.
    """
    train_df = rows.filter("split = 'train'")
    (global_mean,) = train_df.agg(avg("y_real")).first()
    means = broadcast_aggregate_if_small(
        train_df.groupBy(input_col).agg(avg("y_real").alias(name))
    )
    return rows.join(means, input_col, "left").withColumn(
        name, coalesce(name, lit(global_mean).cast("double"))
    )
