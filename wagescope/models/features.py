"""Feature preprocessing fitted before training: imputation values and category vocabularies."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, get, lit

from wagescope.models.design import FeatureLayout
from wagescope.operators.encoding import (
    impute_numeric,
    fit_indicators,
    compute_medians,
    with_indicator_slots,
)
from wagescope.runtime.bounded import create_local_df, pin
from wagescope.runtime.concurrency import run_concurrently
from wagescope.sources.results import ResultFolder


@dataclass(frozen=True)
class FeatureEncoding:
    """The median of each numeric feature, the cardinality of each categorical one, and the one-hot ``indicators``.

    The indicators stay in the DataFrame returned by ``fit_indicators``, so there is no limit on cardinality.
    """

    medians: dict[str, float]
    category_sizes: dict[str, int]
    indicators: DataFrame

    @classmethod
    def learn(cls, numeric_df: DataFrame, categorical_df: DataFrame) -> Self:
        """Fit the encoding on DataFrames of numeric and categorical features."""

        def fit_categories() -> tuple[dict[str, int], DataFrame]:
            indicators_df = pin(
                fit_indicators(
                    categorical_df, categorical_df.columns, len(numeric_df.columns)
                )
            )
            sizes = dict(indicators_df.groupBy("column_name").count().collect())
            return {
                name: sizes.get(name, 0) for name in categorical_df.columns
            }, indicators_df

        medians, categories = run_concurrently(
            numeric_df.sparkSession,
            lambda: compute_medians(numeric_df, numeric_df.columns),
            fit_categories,
        )
        return cls(medians, *categories)

    @property
    def layout(self) -> FeatureLayout:
        """The layout of the encoded feature vector."""
        return FeatureLayout(len(self.medians), tuple(self.category_sizes.values()))

    @property
    def slots(self) -> DataFrame:
        """The ``name`` of every ``slot``: the numeric features, then the indicators as ``<column>_<category>``."""
        numeric_slots_df = create_local_df(
            self.indicators.sparkSession,
            list(enumerate(self.medians)),
            "slot int, name string",
        )
        return numeric_slots_df.union(self.indicators.select("slot", "name"))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a ``<column>_slot`` per categorical column, and ``features``: imputed numeric values, then category codes.

        A code is the category's index within its column, or -1 if the category is unknown.
        """
        offsets = self.layout.first_slots[len(self.medians) :]
        slot_cols = (col(f"{name}_slot") for name in self.category_sizes)
        code_cols = (
            coalesce(slot - offset, lit(-1)) for slot, offset in zip(slot_cols, offsets)
        )
        features = array(*impute_numeric(self.medians).values(), *code_cols).cast(
            "array<double>"
        )
        return with_indicator_slots(
            df, self.indicators, list(self.category_sizes)
        ).withColumn("features", features)

    def save(self, folder: ResultFolder) -> None:
        """Write the encoding to ``folder``."""
        folder.write_table("indicators", self.indicators)
        folder.write_json(
            "encoding", {"medians": self.medians, "category_sizes": self.category_sizes}
        )

    @classmethod
    def load(cls, folder: ResultFolder) -> Self:
        """Load an encoding written by ``save``."""
        return cls(
            **folder.read_json("encoding"), indicators=folder.read_table("indicators")
        )


def slot_metadata(numeric_names: Sequence[str], indicator_names: Sequence[str]) -> dict:
    """Build the MLlib attribute metadata that names each slot of a vector column."""
    attrs = [
        {"idx": slot, "name": name}
        for slot, name in enumerate([*numeric_names, *indicator_names])
    ]
    attrs_by_type = {
        "numeric": attrs[: len(numeric_names)],
        "binary": attrs[len(numeric_names) :],
    }
    return {"ml_attr": {"attrs": attrs_by_type, "num_attrs": len(attrs)}}


def with_slot_vector(
    df: DataFrame, layout: FeatureLayout, output_col: str
) -> DataFrame:
    """Replace the ``features`` array with a sparse MLlib vector: numeric values, then one-hot encoded categories."""
    numeric_cols = {f"_number_{i}": get("features", i) for i in range(layout.numbers)}
    # Cardinalities in the metadata let the encoder skip a scan. It drops the last code, reserved for unknown categories.
    code_cols = {
        f"_code_{i}": expr(f"pmod(features[{i}], {size + 1})").alias(
            f"_code_{i}",
            metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
        )
        for i, size in enumerate(layout.category_sizes, layout.numbers)
        if size
    }
    expanded_df = df.withColumns(numeric_cols).select("*", *code_cols.values())
    indicator_cols = [f"{code_col}_indicators" for code_col in code_cols]
    if code_cols:
        expanded_df = (
            OneHotEncoder(inputCols=list(code_cols), outputCols=indicator_cols)
            .fit(expanded_df)
            .transform(expanded_df)
        )
    assembled_df = VectorAssembler(
        inputCols=[*numeric_cols, *indicator_cols], outputCol=output_col
    ).transform(expanded_df)
    return assembled_df.drop(
        "features", *numeric_cols, *code_cols, *indicator_cols
    ).withMetadata(output_col, {})
