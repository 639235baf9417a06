"""Point-in-time features for each culture, as of its collection time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    greatest,
    least,
    lit,
    map_keys,
    transform,
)

from wardsight.clinical import CATEGORICAL_COLUMNS, EXPOSURE_TOTALS, LABEL
from wardsight.functions.columns import require_columns, string_array
from wardsight.functions.scalars import hours_between, is_resistant
from wardsight.operators.as_of import aggregate_as_of
from wardsight.operators.cohort import (
    SourceTables,
    build_demographics,
    load_panel_results,
)
from wardsight.operators.exposure import DrugPanel
from wardsight.operators.joins import lookup_join
from wardsight.operators.labs import get_panel_labs
from wardsight.runtime import checkpoint_df

_AS_OF_KEYS = ["hadm_id", "culture_time"]
# Makes the as-of cutoff exclusive: events at exactly the culture time are not yet known.
_PLUS_ONE_MICROSECOND = "+ INTERVAL 1 MICROSECOND"


def build_point_in_time_matrix(tables: SourceTables) -> DataFrame:
    """Build one feature row per timestamped specimen that matches an admission of a known patient.

    Lab and exposure features are arrays in panel order. A lab result is included only after it has been both
    sampled and recorded. A prescription contributes the whole hours completed by the culture time.
    """
    require_columns(tables["labevents"], ["storetime"], "labevents")
    cultures = checkpoint_df(
        tables["microbiologyevents"]
        .groupBy("hadm_id", "micro_specimen_id")
        .agg(
            F.min("culture_time").alias("culture_time"),
            F.max(is_resistant().cast("int")).alias(LABEL),
        )
        .dropna(subset=_AS_OF_KEYS)
    )
    drug_panel = DrugPanel.from_table(tables["drug_panel"])
    lab_names = string_array(get_panel_labs(tables["lab_panel"]))
    joined_df = (
        lookup_join(
            cultures,
            build_demographics(tables["admissions"], tables["patients"]),
            ["hadm_id"],
        )
        .join(
            _labs_as_of_culture(cultures, load_panel_results(tables)),
            _AS_OF_KEYS,
            "left",
        )
        .join(
            _exposure_as_of_culture(
                cultures, drug_panel.tag(tables["prescriptions"], "drug")
            ),
            _AS_OF_KEYS,
            "left",
        )
    )
    zero, (drug_count_col, total_hours_col) = lit(0).cast("long"), EXPOSURE_TOTALS
    hours = transform(
        string_array(drug_panel.antibiotics),
        lambda name: coalesce(col("drugs")[name]["hours"], zero),
    )
    return joined_df.select(
        "subject_id",
        "hadm_id",
        "micro_specimen_id",
        "culture_time",
        "age",
        *CATEGORICAL_COLUMNS,
        transform(lab_names, lambda lab: col("labs")[lab]["first"]["valuenum"]).alias(
            "lab_first"
        ),
        transform(lab_names, lambda lab: col("labs")[lab]["peak"]).alias("lab_max"),
        hours.alias("abx_hours"),
        coalesce(array_size(map_keys("drugs")), zero).alias(drug_count_col),
        aggregate(hours, zero, lambda acc, x: acc + x).alias(total_hours_col),
        LABEL,
    )


def _labs_as_of_culture(cultures: DataFrame, lab_results: DataFrame) -> DataFrame:
    events = lab_results.dropna(subset=["charttime", "storetime"]).selectExpr(
        "hadm_id",
        f"greatest(charttime, storetime) {_PLUS_ONE_MICROSECOND} AS culture_time",
        "feature",
        "struct(charttime, valuenum) AS first",
        "valuenum AS peak",
    )
    as_of_df = aggregate_as_of(
        cultures, events, *_AS_OF_KEYS, "feature", {"first": F.min, "peak": F.max}
    )
    return as_of_df.withColumnRenamed("known", "labs")


def _exposure_as_of_culture(cultures: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Compute the cumulative hours of exposure to each antibiotic as of each culture.

    Each prescription is exploded into a start event and one event per completed hour, so exposure is a running sum.
    Hours before the admission's first culture are added to the start event. Hours after its last are excluded.
    """
    bounds = cultures.groupBy("hadm_id").agg(
        F.min("culture_time").alias("first"), F.max("culture_time").alias("last")
    )
    started_df = lookup_join(prescriptions, bounds, ["hadm_id"]).filter(
        "starttime < last"
    )

    def hours_until(cutoff_col: str) -> Column:
        duration = greatest(hours_between("starttime", "stoptime"), lit(0))
        return least(duration, greatest(hours_between("starttime", cutoff_col), lit(0)))

    hourly_df = started_df.select(
        "*", hours_until("first").alias("early"), hours_until("last").alias("late")
    ).selectExpr(
        "hadm_id",
        "antibiotic",
        "starttime",
        "early",
        "explode(sequence(early, late)) AS hour",
    )
    events = hourly_df.selectExpr(
        "hadm_id",
        f"IF(hour = early, starttime {_PLUS_ONE_MICROSECOND}, starttime + hour * INTERVAL '1' HOUR) AS culture_time",
        "antibiotic",
        "IF(hour = early, early, 1) AS hours",
    )
    as_of_df = aggregate_as_of(
        cultures, events, *_AS_OF_KEYS, "antibiotic", {"hours": F.sum}
    )
    return as_of_df.withColumnRenamed("known", "drugs")
