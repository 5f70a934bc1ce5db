"""Cluster phytoplankton samples by community type to compare QC agreement among similar samples."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from limnoqc.codes import COUNTED_PHYTOPLANKTON
from limnoqc.operators.lookups import adaptive_lookup
from limnoqc.operators.running import with_exclusive_running_sum
from limnoqc.plans.biology.profiles import sum_taxon_densities
from limnoqc.session import run_concurrently, get_shuffle_partitions
from limnoqc.sources.tables import read_table
from limnoqc.workspace import materialize

_SAMPLE_KEY = ("loc_id", "sample_num")
_RESTARTS = 4

# A fit converges when no centre moves more than the tolerance. Reaching the iteration limit is an error.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 10_000


def build_hellinger_vectors(densities: DataFrame) -> DataFrame:
    """Build a `features` vector per sample from the square root of each taxon's relative abundance.

    The Euclidean distance between these vectors is the Hellinger distance, which a single bloom
    doesn't dominate. The vectors are sparse, so each stores only its sample's taxa. Partitioning
    and row order are deterministic, which seeded fits need to be reproducible.
    """
    taxa = with_exclusive_running_sum(
        densities.select("taxacode").distinct(), [], "taxacode", F.lit(1)
    )
    entry = F.struct(F.col("before").alias("place"), F.sqrt("density").alias("root"))
    samples = (
        adaptive_lookup(densities, taxa, ["taxacode"], "sample_num")
        .repartition(get_shuffle_partitions(densities.sparkSession), *_SAMPLE_KEY)
        .groupBy(*_SAMPLE_KEY)
        .agg(
            F.count("*").alias("taxon_count"),
            F.sort_array(F.collect_list(entry)).alias("taxa"),
        )
        .withColumn(
            "roots",
            _sparse_vector(taxa.count(), F.col("taxa.place"), F.col("taxa.root")),
        )
    )
    vectors = Normalizer(p=2.0, inputCol="roots", outputCol="features").transform(
        samples
    )
    return vectors.select(*_SAMPLE_KEY, "taxon_count", "features").sortWithinPartitions(
        *_SAMPLE_KEY
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector by a JSON round trip, the only built-in conversion to `VectorUDT`."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def cluster_communities(
    bioresults: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each counted phytoplankton sample to a community type using k-means.

    The best of several restarts is used. Clusters are numbered in the sort order of their centres.
    """
    counted = bioresults.filter(F.col("sample_type") == COUNTED_PHYTOPLANKTON)
    densities = materialize(
        sum_taxon_densities(counted.dropna(subset=list(_SAMPLE_KEY)), _SAMPLE_KEY)
    )
    if densities.isEmpty():
        placeholder_cols = [
            F.lit(0).cast("bigint").alias("taxon_count"),
            F.lit(0).alias("cluster_no"),
        ]
        return densities.select(*_SAMPLE_KEY, *placeholder_cols)

    spark = bioresults.sparkSession
    vectors = materialize(build_hellinger_vectors(densities))

    def fit(restart: int) -> KMeansModel:
        kmeans = KMeans(k=num_clusters, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS)
        model = (
            kmeans.setSeed(seed * _RESTARTS + restart)
            .setInitSteps(num_clusters + 1)
            .fit(vectors)
        )
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise ArithmeticError("the community types did not settle")
        return model

    def rank(model: KMeansModel) -> tuple[int, float]:
        nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return -nonempty_clusters, model.summary.trainingCost

    best = min(
        run_concurrently(
            spark, [partial(fit, restart) for restart in range(_RESTARTS)]
        ),
        key=rank,
    )
    centres = [tuple(centre) for centre in best.clusterCenters()]
    cluster_numbers = F.lit([sorted(centres).index(centre) for centre in centres])
    return best.transform(vectors).select(
        *_SAMPLE_KEY,
        "taxon_count",
        F.get(cluster_numbers, "prediction").alias("cluster_no"),
    )


def community_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the counted phytoplankton samples into four community types."""
    return cluster_communities(read_table(spark, data_dir, "bioresults"))
