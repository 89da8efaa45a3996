"""Test adjusted pay ratios and campaign segmentation against NumPy and pandas on edge-case data."""

import numpy as np
import pandas as pd

from tests.brute_force import (
    design_matrix,
    pairwise_distances,
    least_squares,
    load_postings,
    load_salary_features,
    segmentation_features,
)
from tests.comparing import read_report
from wagescope.plans.campaigns import segment_new_postings
from wagescope.plans.market import adjusted_pay_ratios
from wagescope.schema import SEGMENT_FEATURES


def test_adjusted_pay_ratios_use_least_squares_baseline(spark, odd_data):
    features, salaries = load_salary_features(odd_data)
    train_mask = np.ones(len(salaries), bool)
    postings = load_postings(odd_data).loc[salaries.index]
    postings["expected"] = least_squares(
        design_matrix(features, train_mask, standardize=False),
        salaries.to_numpy(),
        train_mask,
    )
    postings["skill"] = [
        list({item.strip() for item in (text or "").split(",")} - {""})
        for text in postings.required_skills
    ]

    result = (
        adjusted_pay_ratios(spark, odd_data)
        .toPandas()
        .set_index(["dimension", "value"])
        .sort_index()
    )
    for dimension in ("company_name", "job_title", "skill"):
        groups = postings.explode(dimension).groupby(dimension)
        actual = result.loc[dimension]
        assert actual.row_count.to_dict() == groups.size().to_dict()
        np.testing.assert_allclose(
            actual.iloc[:, 1:3], groups[["salary_usd", "expected"]].mean(), atol=1e-3
        )
    divisor = result.expected_salary.where(result.expected_salary >= 1)
    np.testing.assert_allclose(result.pay_ratio, result.mean_salary / divisor)


def test_new_postings_are_assigned_to_nearest_historical_centroid(
    spark, odd_data, folder
):
    result = (
        segment_new_postings(spark, odd_data, folder.root)
        .toPandas()
        .set_index("row_ord")
        .sort_index()
    )
    assert result.index.tolist() == sorted(
        pd.read_parquet(f"{odd_data}/raw_postings_b.parquet").row_ord
    )

    points = segmentation_features(odd_data)
    centroids = np.array(list(folder.read_json("model")["centres"].values()))
    segments = points.groupby(
        pairwise_distances(points.to_numpy(), centroids).argmin(axis=1)
    )
    np.testing.assert_allclose(segments.mean(), centroids, atol=0.01)
    assert segments.years_experience.mean().is_monotonic_increasing

    historical = load_postings(odd_data)[list(SEGMENT_FEATURES)].pipe(
        lambda df: df.fillna(df.median())
    )
    new_features = (
        pd.read_parquet(folder.path("assigned"))
        .set_index("row_ord")
        .sort_index()[list(SEGMENT_FEATURES)]
    )
    expected = pairwise_distances(
        ((new_features - historical.mean()) / historical.std(ddof=0)).to_numpy(),
        centroids,
    )
    np.testing.assert_allclose(result[["junior_distance", "senior_distance"]], expected)
    assert ((result.segment == "senior") == expected.argmin(axis=1)).all()
    sizes = read_report(folder, "segment_profile").row_count.tolist()
    assert sizes == [*segments.size(), *result.groupby("segment").size()]
