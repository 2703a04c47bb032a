"""Tests for cleaning, encoding and scaling, using a table small enough to verify by hand."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.feature import StandardScaler

from tabcluster.food import FOOD_ROLES
from tabcluster.functions.columns import create_local_dataframe
from tabcluster.operators import cleaning, encoding, sampling, scaling
from tabcluster.operators.imputation import fill_with_group_medians
from tabcluster.operators.kmeans import KMeans
from tabcluster.operators.points import Points
from tabcluster.operators.preparation import Preparation
from tabcluster.operators.profiling import missing_threshold_sweep
from tabcluster.roles import ColumnRoles

COLUMNS = "code product_name pnns_groups_1 pnns_groups_2 ecoscore_grade energy fat constant sparse".split()
ROWS = [
    ("1", "oat bar", "Cereals", "Bars", "a", "100", "1", "5", "7"),
    ("2", None, "Cereals", "Bars", "b", "200", "2", "5", "NaN"),
    ("3", "cheddar", "Dairy", "Cheese", "b", "600", "3", "5", None),
    ("4", "cola", "Drinks", "Soda", "e", "40", None, "5", None),
    ("5", "tonic", None, "Soda", "e", "45", None, "5", None),
    ("6", "brie", "Dairy", "Cheese", "c", "500", None, "5", "9"),
]


@pytest.fixture
def raw(spark):
    return create_local_dataframe(
        spark, ROWS, ", ".join(f"{name} string" for name in COLUMNS)
    )


def test_cleaning_keeps_half_missing_column_and_preserves_column_order(raw):
    cleaned_df = cleaning.clean_table(raw, FOOD_ROLES, carry=["product_name"])
    assert cleaned_df.columns == COLUMNS[1:-1]
    assert cleaned_df.collect() == [row[1:-1] for row in ROWS[:3]]


def test_keeps_column_exactly_at_missing_threshold():
    assert cleaning.MissingCounts(90, {"at": 63, "above": 64}).dense(0.7) == ["at"]


def test_threshold_sweep(raw):
    sweep = sorted(missing_threshold_sweep(raw.drop("code", "product_name")).collect())
    assert [row.columns_dropped for row in sweep] == [3, 2, 2, 2, 1, 1, 0, 0, 0]


def test_drop_incomplete_rows_drops_float_nan_but_keeps_nan_string(spark):
    df = create_local_dataframe(
        spark, [("NaN", 1.0), ("1", float("nan"))], "`a.b` string, c double"
    )
    assert cleaning.drop_incomplete_rows(df).collect() == [("NaN", 1.0)]


def test_prepared_table_has_float_features_and_both_vector_columns(raw):
    prepared_df = Preparation.fit(raw, FOOD_ROLES).transform(raw, ["code"])
    group_columns = [
        "pnns_groups_1_Cereals",
        "pnns_groups_1_Dairy",
        "pnns_groups_2_Bars",
        "pnns_groups_2_Cheese",
    ]
    feature_names = [
        "energy",
        "fat",
        "constant",
        *group_columns,
        "ecoscore_grade_a",
        "ecoscore_grade_b",
    ]
    vector_dtypes = [("features", "vector"), ("scaled_features", "vector")]
    assert prepared_df.dtypes == [
        ("code", "string"),
        *((name, "float") for name in feature_names),
        *vector_dtypes,
    ]

    first_row = prepared_df.orderBy("code").first()
    assert (
        list(first_row.features)
        == list(first_row[1:-2])
        == [100, 1, 5, 1, 0, 1, 0, 1, 0]
    )
    assert_allclose(
        first_row.scaled_features, [0.377964, 1, 0, *[3**0.5, 0] * 3], atol=1e-6
    )
    assert KMeans().fit(prepared_df).summary.costs.sum() == pytest.approx(3.571429)


@pytest.mark.parametrize("with_mean", [False, True])
def test_scaler_agrees_with_mllib(raw, with_mean):
    df = scaling.assemble_features(raw, ["energy", "constant"])
    mllib_scaler = StandardScaler(
        inputCol="features", outputCol="theirs", withMean=with_mean
    ).fit(df)
    scaled_df = scaling.Scaler.fit(df, "features").transform(
        mllib_scaler.transform(df), with_mean=with_mean
    )
    for row in scaled_df.collect():
        assert_allclose(row.scaled_features, row.theirs)


def test_assemble_features_rejects_or_skips_invalid_values(spark):
    df = create_local_dataframe(
        spark, [("1",), ("inf",), ("NaN",), ("x",), (None,)], "`a.b``c` string"
    )
    valid_df = scaling.assemble_features(df, df.columns, on_invalid="skip")
    assert [list(row.features) for row in valid_df.collect()] == [[1]]
    with pytest.raises(Exception, match="not a finite number"):
        scaling.assemble_features(df, df.columns).collect()


def test_one_hot_encoding_creates_unique_column_per_category(spark):
    df = create_local_dataframe(
        spark, enumerate(["a", "A", "a.b", "a`b", None]), "id int, kind string"
    )
    encoded_df = encoding.one_hot_encode(df, encoding.fit_vocabularies(df, ["kind"]))
    assert encoded_df.columns == ["id", "kind_A", "kind_a_2", "kind_a.b", "kind_a`b"]
    assert [row[1:] for row in encoded_df.collect()] == [
        (0, 1, 0, 0),
        (1, 0, 0, 0),
        (0, 0, 1, 0),
        (0, 0, 0, 1),
        (0,) * 4,
    ]


def test_encoding_rejects_unknown_columns_and_oversized_vocabularies(raw):
    with pytest.raises(ValueError, match="unknown columns: colour"):
        encoding.fit_vocabularies(raw, ["colour"])
    with pytest.raises(ValueError, match="too many"):
        encoding.fit_vocabularies(raw, ["code"], max_flags=5)
    with pytest.raises(ValueError, match="too many"):
        Preparation.fit_features(
            raw, cleaning.RowRule(["energy", "code"], ["code"]), max_flags=5
        )


def test_high_cardinality_fails_only_when_expanded_to_columns(spark):
    df = spark.range(0, 10_000, 1, 2).selectExpr(
        "string(id % 7) AS amount", "string(id) AS kind"
    )
    preparation = Preparation.fit(df, ColumnRoles(categorical=("kind",)))
    assert preparation.statistics(spark).count() == 10_001
    points = Points.of(preparation.with_points(df.limit(1000)), scaling.SCALED_FEATURES)
    assert points.fold(
        lambda vectors, _: {"flags": np.count_nonzero(vectors[:, 1:])}
    ) == {"flags": 1000}
    with pytest.raises(ValueError, match="too many for one column each"):
        preparation.transform(df)


def test_preparation_raises_descriptive_errors(spark):
    df = create_local_dataframe(spark, [("1",), ("traces",)], "amount string")
    with pytest.raises(ValueError, match="no row is kept"):
        Preparation.fit(df.where("amount != '1'"), ColumnRoles())
    with pytest.raises(ValueError, match="no column is left"):
        Preparation.fit(df, ColumnRoles(ignored=("amount",)))
    with pytest.raises(ValueError, match="amount holds 'traces'"):
        Preparation.fit(df, ColumnRoles(), strict=True)


@pytest.mark.parametrize(
    ("columns", "categorical", "names"),
    [
        (["energy", "sparse"], ("sparse",), ["energy"]),
        (["constant"], ("constant",), ["constant_5"]),
    ],
)
def test_supports_all_numeric_or_all_categorical_features(
    raw, columns, categorical, names
):
    df = raw.select(*columns)
    preparation = Preparation.fit(df, ColumnRoles(categorical=categorical))
    assert preparation.feature_names == names
    assert (
        len(preparation.transform(df).collect())
        == len(preparation.with_points(df).collect())
        == 6
    )


def test_prepares_single_row_with_typed_columns(spark):
    df = create_local_dataframe(
        spark, [(2, 1e-7, 3)], "whole int, tiny double, grade int"
    )
    row = Preparation.fit(df, ColumnRoles(categorical=("grade",))).transform(df).first()
    assert list(row.features) == [2, np.float32(1e-7), 1] and list(
        row.scaled_features
    ) == [0, 0, 0]


def test_saved_preparation_round_trips_and_is_not_overwritten(spark, raw, tmp_path):
    preparation = Preparation.fit(raw, FOOD_ROLES)
    path = str(tmp_path / "saved")
    preparation.save(spark, path)
    assert Preparation.load(spark, path) == preparation
    with pytest.raises(FileExistsError):
        preparation.save(spark, path)


def test_imputation_falls_back_to_global_median_then_null(spark):
    rows = [
        ("a", "1", None),
        ("a", "2", None),
        ("a", "x", None),
        (None, "10", None),
        (None, None, None),
        ("b", "", ""),
    ]
    imputed_df = fill_with_group_medians(
        create_local_dataframe(spark, rows, "kind string, x string, y string"),
        ["x", "y"],
        "kind",
    )
    expected = {
        "x": [1, 2, 1.5, 10, 10, 2],
        "y": [None] * 6,
        "gaps": [1, 1, 2, 1, 2, 2],
    }
    assert imputed_df.drop("kind").toArrow().to_pydict() == expected


def test_sample_by_key_is_independent_of_partitioning(spark):
    samples = [
        set(sampling.sample_by_key(spark.range(0, 5000, 1, partitions), "id").collect())
        for partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and 400 < len(samples[0]) < 600
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_rows(spark.range(1), 1.5)
