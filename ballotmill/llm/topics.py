"""Topic clustering for an unlabeled corpus using spherical k-means on hashed term frequencies, with no Python UDFs.

Each document vector is centered on the mean of its language and normalized; otherwise the clusters would simply match
the languages. The text is scanned once, and later passes read only these compact vectors. All sums across rows use
integers, so the result does not depend on partitioning or task retries.
"""

import json
import math
from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotmill.llm.skew import join_lookup
from ballotmill.llm.staging import materialize
from ballotmill.operators.shaping import with_pushdown_barrier
from ballotmill.sources.tables import ensure_parallelism
from ballotmill.sources.workspace import new_output_path, scratch_folder

NUM_TOPICS = 8
NUM_BUCKETS = 64

# The fixed-point norm of a unit vector, and the relative similarity gain below which k-means has converged.
_FIXED_POINT_SCALE = 10_000
_CONVERGENCE_TOLERANCE = 0.02


def with_learned_topic(
    docs: DataFrame, num_topics: int = NUM_TOPICS, seed: int = 0
) -> DataFrame:
    """Cluster the documents into at most `num_topics` topics and replace `text` with the `topic` ID.

    Requires `text` and `lang` columns. Null text is treated as empty, a null `lang` is its own language, and texts are
    never truncated. Duplicate rows get the same topic, other columns pass through, and empty input gives empty output.
    """
    vector_sum = F.array(
        *(F.sum(F.get("vector", bucket)) for bucket in range(NUM_BUCKETS))
    )
    row_hash = F.xxhash64(F.lit(seed), "text", "lang")
    passthrough = F.struct("*").dropFields("text", "topic")
    with scratch_folder(docs.sparkSession) as scratch:
        features = materialize(
            _vectorize_text(
                docs.select(
                    "text", "lang", row_hash.alias("draw"), passthrough.alias("others")
                )
            ),
            scratch,
        )
        lang_means = features.groupBy("lang").agg(
            vector_sum.alias("sums"), F.count("*").alias("rows")
        )
        lang_means = lang_means.select(
            "lang",
            F.transform("sums", lambda total: total / F.col("rows")).alias("average"),
        )
        points = materialize(
            _center_by_language(
                ensure_parallelism(features, "draw"), materialize(lang_means, scratch)
            ),
            scratch,
        )

        seed_points = points.groupBy(F.pmod("draw", F.lit(num_topics))).agg(
            F.min(F.struct("draw", "vector"))["vector"]
        )
        centroids, prev_similarity, similarity = (
            [_l2_normalize(vector) for _, vector in sorted(seed_points.collect())],
            -math.inf,
            0,
        )
        while similarity - prev_similarity > _CONVERGENCE_TOLERANCE * abs(similarity):
            assignments = points.select(
                "vector", F.inline(F.array(_nearest_centroid(centroids)))
            )
            cluster_sums = sorted(
                assignments.groupBy("topic").agg(vector_sum).collect()
            )
            centroids = [_l2_normalize(total) for _, total in cluster_sums]
            prev_similarity, similarity = similarity, sum(
                math.hypot(*total) for _, total in cluster_sums
            )
        labeled = points.withColumn(
            "topic", _nearest_centroid(centroids)["topic"]
        ).select("others.*", "topic")
        return materialize(labeled, new_output_path(docs.sparkSession, "topics"))


def _vectorize_text(df: DataFrame) -> DataFrame:
    """Replace `text` with a fixed-point `vector` holding the square root of each hash bucket's relative frequency."""
    words = F.split(
        F.replace(F.coalesce("text", F.lit("")), F.lit("\n"), F.lit(" ")), " "
    )
    hashing_tf = HashingTF(
        numFeatures=NUM_BUCKETS, inputCol="words", outputCol="counts"
    )
    df = hashing_tf.transform(df.withColumn("words", words)).withColumn(
        "counts", vector_to_array(F.col("counts"))
    )
    df = with_pushdown_barrier(df.drop("text", "words"), "counts")
    return _with_unit_vector(
        df, F.transform("counts", lambda count: F.sqrt(count))
    ).drop("counts")


def _center_by_language(features: DataFrame, lang_means: DataFrame) -> DataFrame:
    """Subtract the language mean from each `vector` and renormalize. A vector equal to the mean becomes zero."""
    df = join_lookup(features, lang_means, ["lang"], "draw")
    return _with_unit_vector(
        df, F.zip_with("vector", "average", lambda x, mean: x - mean)
    ).drop("average")


def _with_unit_vector(df: DataFrame, vector: Column) -> DataFrame:
    df = with_pushdown_barrier(df.withColumn("vector", vector), "vector")
    norm = F.sqrt(F.aggregate("vector", F.lit(1e-9), lambda acc, x: acc + x * x))
    df = with_pushdown_barrier(
        df.withColumn("scale", _FIXED_POINT_SCALE / norm), "scale"
    )
    scaled = F.transform("vector", lambda x: (x * F.col("scale")).cast("int"))
    return df.withColumn("vector", scaled).drop("scale")


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a (similarity, topic) struct for the centroid with the highest dot product with `vector`."""

    def score_centroid(centroid: Column, topic: Column) -> Column:
        products = F.zip_with("vector", centroid, lambda x, y: x * y)
        similarity = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(similarity.alias("similarity"), topic.alias("topic"))

    return F.array_max(
        F.transform(
            F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
            score_centroid,
        )
    )


def _l2_normalize(vector: Sequence[int]) -> list[float]:
    norm = math.hypot(*vector) or 1.0
    return [x / norm for x in vector]
