"""Build training examples from stored flows: labels, feature vectors, splits and samples."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    count_if,
    explode,
    format_string,
    isnull,
    raise_error,
    when,
)

from flowwarden.functions import draws
from flowwarden.functions.labels import binary_label
from flowwarden.functions.rows import feature_array, is_complete
from flowwarden.schema import (
    FEATURE_COLUMNS,
    METADATA_COLUMNS,
    get_feature_columns,
    quoted,
    validate_numeric_features,
)

SAMPLE_FRACTIONS = (0.25, 0.5, 1.0)
NULL_LABEL_POLICIES = ("attack", "drop", "error")


def build_training_table(
    store: DataFrame,
    null_label_policy: Literal["attack", "drop", "error"] = "attack",
    metadata_columns: Collection[str] = METADATA_COLUMNS,
) -> DataFrame:
    """Select ``record_id``, the features and ``binary_label``, dropping all other metadata.

    ``null_label_policy`` sets whether an unlabelled flow counts as an attack, is dropped or fails
    the job.
    """
    if null_label_policy not in NULL_LABEL_POLICIES:
        raise ValueError(f"null_label must be one of {', '.join(NULL_LABEL_POLICIES)}")
    features = get_feature_columns(store.schema, metadata_columns)
    validate_numeric_features(store.schema, features)
    target = binary_label()
    if null_label_policy == "drop":
        store = store.filter("label IS NOT NULL")
    elif null_label_policy == "error":
        error = raise_error(format_string("Record %s has no label", "record_id"))
        target = when(isnull("label"), error).otherwise(target)
    labelled = store.withColumn("binary_label", target)
    return labelled.selectExpr("record_id", *map(quoted, features), "binary_label")


def with_features(
    flows: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    keep: Collection[str] = (),
) -> DataFrame:
    """Combine the feature columns into a ``features`` array and derive ``binary_label`` if missing.

    The original feature columns are dropped unless listed in ``keep``.
    """
    validate_numeric_features(flows.schema, features)
    passthrough_columns = [
        name for name in flows.columns if name not in features or name in keep
    ]
    target = (
        [binary_label()]
        if "label" in passthrough_columns and "binary_label" not in passthrough_columns
        else []
    )
    return flows.select(*passthrough_columns, feature_array(features), *target)


def assemble_features(
    flows: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    strict: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Apply :func:`with_features` and keep only the flows that are valid random forest input.

    Flows with a null or NaN feature are dropped, or fail the job if ``strict`` is set. If an
    ``observation`` is given, its ``set_aside`` metric counts these flows in the same pass.
    """
    examples = with_features(flows, features)
    is_valid = is_complete()
    if observation is not None:
        examples = examples.observe(observation, count_if(~is_valid).alias("set_aside"))
    if strict:
        error = raise_error(
            format_string("Record %s has a null or NaN feature", "record_id")
        )
        is_valid = when(is_valid, True).otherwise(error)
    return examples.filter(is_valid)


def split(store: DataFrame, seed: int = draws.SEED) -> DataFrame:
    """Assign each record to the train or test ``subset``."""
    return store.select("record_id", binary_label(), draws.subset(seed))


def format_fraction(fraction: float) -> str:
    return f"{fraction * 100:g}%"


def sample_by_fractions(
    store: DataFrame,
    fractions: Sequence[float] = SAMPLE_FRACTIONS,
    seed: int = draws.SEED,
) -> DataFrame:
    """Sample the records at each of the given fractions in a single scan."""
    sizes = array(
        *(
            when(draws.in_sample(frac, seed), format_fraction(frac))
            for frac in fractions
        )
    )
    samples = store.select(
        explode(sizes).alias("dataset_size"), "record_id", binary_label()
    )
    return samples.filter("dataset_size IS NOT NULL")
