"""Word2Vec embeddings for short token lists, and PCA projection for plotting."""

from typing import NamedTuple

from pyspark.ml.feature import PCA, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, avg, col, lit, size, sort_array

from newsgauge.models.layout import repartition_for_training
from newsgauge.operators.reuse import checkpoint_frame
from newsgauge.operators.sizing import create_small_frame
from newsgauge.settings import SEED

DIMENSIONS = 100
_WINDOW = 5
# The theme code corpus is small: at Spark's default learning rate, vectors barely move from their random initial values.
_EPOCHS = 3
_STEP_SIZE = 0.1
# Tasks on the same executor update shared weights in place, so training is only deterministic with a
# single partition. The work is bounded by the theme vocabulary, regardless of feed size.
EMBEDDING_PARTITIONS = 1


class Embeddings(NamedTuple):
    """The ``embedding`` of each ``word``, and the input rows with their mean word embedding."""

    words: DataFrame
    sentences: DataFrame


def fit_embeddings(
    sentences: DataFrame,
    tokens_col: str,
    seed: int = SEED,
    n_partitions: int = EMBEDDING_PARTITIONS,
) -> Embeddings:
    """Train an embedding for every token, with no minimum frequency. Rows without tokens get the zero vector.

    Results are deterministic for a given seed, regardless of input partitioning. Increasing
    ``n_partitions`` trades determinism for speed.
    """
    sentences = checkpoint_frame(sentences)
    (token_count,) = sentences.agg(F.sum(size(tokens_col))).first()
    if not token_count:
        empty_words_df = create_small_frame(
            sentences.sparkSession, [], "word string, embedding array<double>"
        )
        return Embeddings(
            empty_words_df,
            sentences.withColumn("embedding", array_repeat(lit(0.0), DIMENSIONS)),
        )
    model = Word2Vec(
        inputCol="_tokens",
        outputCol="embedding",
        vectorSize=DIMENSIONS,
        windowSize=_WINDOW,
        minCount=1,
        maxIter=_EPOCHS,
        stepSize=_STEP_SIZE,
        numPartitions=n_partitions,
        seed=seed,
    ).fit(
        repartition_for_training(
            sentences.select(col(tokens_col).alias("_tokens")), "_tokens", n_partitions
        )
    )
    # Sort tokens to fix the summation order, so identical bags of tokens get exactly the same vector.
    averaged_df = model.transform(
        sentences.withColumn("_tokens", sort_array(tokens_col))
    ).drop("_tokens")
    return Embeddings(
        model.getVectors().select(
            "word", vector_to_array(col("vector")).alias("embedding")
        ),
        averaged_df.withColumn("embedding", vector_to_array(col("embedding"))),
    )


def with_principal_components(
    df: DataFrame, embedding_col: str, n_components: int = 3
) -> DataFrame:
    """Project the centred embeddings onto their top principal components, adding ``pc1``, ``pc2``, etc."""
    output_cols = [f"pc{i}" for i in range(1, n_components + 1)]
    if len(df.select(lit(1)).take(2)) < 2:
        return df.withColumns(dict.fromkeys(output_cols, lit(0.0)))
    vectors_df = df.withColumn("_vector", array_to_vector(col(embedding_col)))
    model = PCA(k=n_components, inputCol="_vector", outputCol="_projected").fit(
        vectors_df
    )
    projected_df = model.transform(vectors_df).withColumn(
        "_projected", vector_to_array(col("_projected"))
    )
    # Spark ML projects without centring. Projection is linear, so the mean can be subtracted afterwards.
    components = [col("_projected")[i] for i in range(n_components)]
    means = projected_df.agg(*map(avg, components)).first()
    centred_cols = {
        name: component - mean
        for name, component, mean in zip(output_cols, components, means)
    }
    return projected_df.withColumns(centred_cols).drop("_vector", "_projected")
