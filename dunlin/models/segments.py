"""K-means segmentation of clients by call behaviour."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.sources.scratch import materialize
from dunlin.stages.calls import AGENT

NUM_SEGMENTS = 5
BEHAVIOUR_FEATURES = [
    "gestiones",
    "contactos_efectivos",
    "compromisos",
    "gestiones_humano",
]


def aggregate_call_behaviour(calls: DataFrame) -> DataFrame:
    """Count total calls, effective contacts, promises to pay and agent calls per client."""
    conditions = [
        F.lit(True),
        "es_contacto_efectivo",
        "es_compromiso",
        F.col("canal_origen") == AGENT,
    ]
    return calls.groupBy("cod_luna").agg(
        *(
            F.count_if(flag).alias(name)
            for name, flag in zip(BEHAVIOUR_FEATURES, conditions)
        )
    )


@dataclass(frozen=True)
class SegmentModel:
    """Standardization parameters for the log-transformed counts, and the cluster centres in that scaled space."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, behaviour: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
    ) -> SegmentModel:
        """Fit k-means on distinct feature profiles weighted by client count, as they are far fewer than clients."""
        profiles = materialize(behaviour.groupBy(*BEHAVIOUR_FEATURES).count())
        means = (F.zeroifnull(F.avg(F.log1p(name))) for name in BEHAVIOUR_FEATURES)
        scales = (
            F.when(
                F.min(name) < F.max(name), 1 / F.stddev_pop(F.log1p(name))
            ).otherwise(0)
            for name in BEHAVIOUR_FEATURES
        )
        model = cls(
            *behaviour.select(F.array(*means), F.array(*scales)).first(),
            centres=[[0.0] * len(BEHAVIOUR_FEATURES)],
        )
        if not any(model.scales):
            return model
        points = model._scaled(profiles).select(
            array_to_vector("point").alias("features"), "count"
        )
        # Random init always yields k centres; the default may yield fewer on small inputs, which Spark can't handle.
        k = min(num_segments, profiles.count())
        kmeans_model = KMeans(
            k=k, initMode="random", weightCol="count", seed=seed, tol=0.01
        ).fit(points)
        centres = sorted(centre.tolist() for centre in kmeans_model.clusterCenters())
        return replace(model, centres=centres)._without_empty_segments(
            profiles, num_segments
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        schema = (
            "means array<double>, scales array<double>, centres array<array<double>>"
        )
        return cls(*spark.read.schema(schema).parquet(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        fields = (F.lit(values).alias(name) for name, values in vars(self).items())
        spark.range(0, 1, numPartitions=1).select(*fields).write.parquet(path)

    def assign(self, behaviour: DataFrame) -> DataFrame:
        """Add `segmento`, the 1-based index of the nearest centre, to existing or new clients."""
        return self._placed(behaviour).select(*behaviour.columns, "segmento")

    def _scaled(self, behaviour: DataFrame) -> DataFrame:
        z_scores = (
            (F.log1p(name) - mean) * scale
            for name, mean, scale in zip(BEHAVIOUR_FEATURES, self.means, self.scales)
        )
        return behaviour.withColumn("point", F.array(*z_scores))

    def _placed(self, behaviour: DataFrame) -> DataFrame:
        squared_diffs = (
            (f"pow(point[{i}] - ({coord!r}D), 2)" for i, coord in enumerate(centre))
            for centre in self.centres
        )
        distances = F.array(*(F.expr(" + ".join(terms)) for terms in squared_diffs))
        return (
            self._scaled(behaviour)
            .withColumn("distances", distances)
            .selectExpr("*", "array_min(distances) AS distance")
            .selectExpr("*", "array_position(distances, distance) AS segmento")
        )

    def _without_empty_segments(
        self, profiles: DataFrame, num_segments: int
    ) -> SegmentModel:
        """Reseed missing or empty clusters with the profiles farthest from their centres, unless all distances are 0."""
        farthest = F.max(F.struct("distance", "point")).alias("worst")
        non_empty = (
            self._placed(profiles)
            .groupBy("segmento")
            .agg(farthest)
            .orderBy("segmento")
            .collect()
        )
        distance, point = max(segment.worst for segment in non_empty)
        if len(non_empty) == num_segments or distance == 0:
            return self
        centres = [self.centres[segment.segmento - 1] for segment in non_empty]
        return replace(self, centres=[*centres, point])._without_empty_segments(
            profiles, num_segments
        )
