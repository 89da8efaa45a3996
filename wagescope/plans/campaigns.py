"""Route new postings to hiring campaigns using a segmentation model fitted once on the archive."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, expr, lit, sqrt

from wagescope.clustering.kmeans import kmeans
from wagescope.clustering.space import MicroClusters, Points
from wagescope.operators.columns import ensure_columns, union_by_name
from wagescope.operators.encoding import (
    impute_numeric,
    compute_means_and_stddevs,
    standardize,
    compute_medians,
)
from wagescope.plans.preparation import prepare_postings
from wagescope.schema import ROW_ORDER, SEGMENT_FEATURES
from wagescope.sources.results import ResultFolder
from wagescope.sources.tables import read_postings, read_raw_table


@dataclass(frozen=True)
class SeniorityModel:
    """Imputation medians, means and standard deviations, and junior and senior centroids fitted on the archive."""

    medians: dict[str, float]
    scaling: dict[str, list[float]]
    centres: dict[str, list[float]]

    @classmethod
    def learn(cls, postings: DataFrame) -> Self:
        """Fit k-means with two clusters and label the one requiring more years of experience as senior."""
        medians = compute_medians(postings, SEGMENT_FEATURES)
        scaling = compute_means_and_stddevs(postings, impute_numeric(medians))
        features = array(*standardize(impute_numeric(medians), scaling).values())
        points = Points.of(
            postings.select(col(ROW_ORDER).alias("row_id"), features.alias("point")),
            len(medians),
        )
        centroids = kmeans(MicroClusters.of(points), [2])[2].means
        sorted_centroids = centroids[
            centroids[:, SEGMENT_FEATURES.index("years_experience")].argsort()
        ].tolist()
        return cls(
            medians,
            scaling,
            {"junior": sorted_centroids[0], "senior": sorted_centroids[-1]},
        )

    def assign(self, postings: DataFrame) -> DataFrame:
        """Impute the features and add the distance to each centroid and the nearest ``segment``. Ties go to junior."""
        imputed = impute_numeric(self.medians)
        features = standardize(imputed, self.scaling).values()
        distances = {
            f"{segment}_distance": sqrt(
                sum(
                    (feature - coord) ** 2 for feature, coord in zip(features, centroid)
                )
            )
            for segment, centroid in self.centres.items()
        }
        nearest_segment = expr(
            "if(senior_distance < junior_distance, 'senior', 'junior')"
        )
        return postings.withColumns(imputed | distances).withColumn(
            "segment", nearest_segment
        )


def segment_new_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model on the archive, then use it to route source b postings to the junior or senior campaign."""
    folder = ResultFolder.open(spark, output_dir, "segment_new_postings")
    archive, new_postings = (
        ensure_columns(df, SEGMENT_FEATURES, lit(None).cast("double"))
        for df in (
            read_postings(spark, data_dir),
            prepare_postings(read_raw_table(spark, data_dir, "b")),
        )
    )
    folder.write_json("model", asdict(SeniorityModel.learn(archive)))
    model = SeniorityModel(**folder.read_json("model"))
    assigned = folder.write_table("assigned", model.assign(new_postings))

    aggregates = [
        count("*").alias("row_count"),
        *(avg(name).alias(name) for name in SEGMENT_FEATURES),
    ]
    datasets = {"archive": model.assign(archive), "new": assigned}
    profiles = (
        df.groupBy(lit(name).alias("dataset"), "segment").agg(*aggregates)
        for name, df in datasets.items()
    )
    folder.write_report(
        "segment_profile", union_by_name(profiles).orderBy("dataset", "segment")
    )
    return assigned.select(ROW_ORDER, "segment", "junior_distance", "senior_distance")
