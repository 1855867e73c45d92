"""Models that predict no-shows and visit duration from the features known when an appointment is booked.

Both models are trained on records before a cutoff date, then scored and evaluated on the later records.
"""

from datetime import date
from math import log

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.analytics.visits import minutes_between
from chartloom.defaults import AS_OF, HISTORY_CUTOFF
from chartloom.functions.columns import alias_columns, project
from chartloom.functions.dates import (
    age_in_years,
    is_before_date,
    is_valid_date,
    minute_of_day,
)
from chartloom.functions.records import (
    is_telephone_encounter,
    filter_not_deleted,
    is_no_show,
    is_completed_visit,
)
from chartloom.functions.text import normalize_code
from chartloom.models.effects import EffectsModel
from chartloom.operators.joins import lookup
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir, stage

# Durations outside this range are treated as data entry errors.
MIN_VISIT_MINUTES = 1
MAX_VISIT_MINUTES = 240

NO_SHOW_MODEL = EffectsModel(
    family="binomial",
    features=("visittype", "newpt", "weekday", "hour", "selfpay", "ageband"),
    group="patientid",
    shrinkage=1.5,
    neutral=(0.0, 1.0),
)

# Durations are log-transformed because a doctor's effect is multiplicative across visit types.
VISIT_LENGTH_MODEL = EffectsModel(
    family="gaussian",
    features=("visittype", "newpt", "weekday", "hour", "planned"),
    group="doctorid",
    shrinkage=5.0,
    neutral=(log(15), log(30)),
)


def _booking_features(cutoff: date) -> dict[str, Column]:
    return {
        "visittype": normalize_code("visittype"),
        "newpt": F.col("newpt"),
        "weekday": F.weekday(F.to_date("encdate")),
        "hour": F.hour("starttime"),
        "training": is_before_date("encdate", cutoff),
    }


def no_show_model(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    cutoff: date = HISTORY_CUTOFF,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict the no-show probability of each completed or missed appointment from ``cutoff`` to ``as_of``.

    Writes the ``model``, the ``scores`` and the ``quality`` metrics: ROC AUC, mean score and mean label.
    """
    snapshot = open_snapshot(spark, source)
    output_dir = resolve_output_dir(spark, output, "no_show_model")
    past_encounters_df = filter_not_deleted(snapshot["enc"]).filter(
        is_valid_date("encdate") & is_before_date("encdate", as_of)
    )
    labeled_df = project(
        past_encounters_df.filter(
            (is_completed_visit() | is_no_show()) & ~is_telephone_encounter()
        ),
        "encounterid patientid",
        target=is_no_show().cast("double"),
        **_booking_features(cutoff),
    )
    age_band = F.floor(age_in_years("dob", cutoff) / 20)
    features_df = stage(
        lookup(
            labeled_df,
            snapshot["users"],
            "patientid",
            "uid",
            "selfpay",
            ageband=age_band,
        )
    )
    NO_SHOW_MODEL.fit(features_df.filter("training"), f"{output_dir}/model")
    holdout_df = NO_SHOW_MODEL.predict(
        features_df.filter("NOT training"), f"{output_dir}/model"
    )
    probability = 1 / (1 + F.exp(-F.col("linear")))
    scores_df = write_table(
        project(
            holdout_df,
            "encounterid",
            label=F.col("target").cast("int"),
            score=probability,
        ),
        f"{output_dir}/scores",
    )
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scores_df
    )
    metrics = alias_columns(
        cases=F.count("*"),
        roc_auc=F.lit(roc_auc),
        mean_score=F.avg("score"),
        mean_label=F.avg("label"),
    )
    write_table(scores_df.agg(*metrics), f"{output_dir}/quality")
    return scores_df


def visit_length_model(
    spark: SparkSession,
    source: SnapshotOrFolder,
    output: str | None = None,
    cutoff: date = HISTORY_CUTOFF,
) -> DataFrame:
    """Predict the in-room duration in minutes of each timed visit from ``cutoff`` on, for sizing appointment slots.

    Writes the ``model``, the ``predictions`` and the ``quality`` metrics: the mean absolute error of the model and
    of a baseline that always predicts the training median.
    """
    output_dir = resolve_output_dir(spark, output, "visit_length_model")
    timed_visits_df = filter_not_deleted(open_snapshot(spark, source)["enc"]).filter(
        is_valid_date("encdate") & is_valid_date("timein") & is_valid_date("timeout")
    )
    actual_minutes = F.col("actual_minutes")
    durations_df = project(
        timed_visits_df,
        "encounterid doctorid",
        actual_minutes=minutes_between("timein", "timeout"),
        planned=minute_of_day("endtime") - minute_of_day("starttime"),
        **_booking_features(cutoff),
    )
    features_df = stage(
        durations_df.filter(
            actual_minutes.between(MIN_VISIT_MINUTES, MAX_VISIT_MINUTES)
        ).withColumn("target", F.ln(actual_minutes))
    )
    VISIT_LENGTH_MODEL.fit(features_df.filter("training"), f"{output_dir}/model")
    holdout_df = VISIT_LENGTH_MODEL.predict(
        features_df.filter("NOT training"), f"{output_dir}/model"
    )
    clipped_minutes = F.greatest(
        F.least(F.exp("linear"), F.lit(MAX_VISIT_MINUTES)), F.lit(MIN_VISIT_MINUTES)
    )
    predictions_df = write_table(
        project(
            holdout_df, "encounterid actual_minutes", predicted_minutes=clipped_minutes
        ),
        f"{output_dir}/predictions",
    )
    training_median = (
        features_df.filter("training")
        .agg(F.percentile_approx(actual_minutes, 0.5))
        .scalar()
    )
    errors_df = project(
        predictions_df,
        model=F.abs(actual_minutes - F.col("predicted_minutes")),
        median=F.abs(actual_minutes - training_median),
    )
    metrics = alias_columns(
        cases=F.count("*"),
        mean_absolute_error=F.avg("model"),
        median_baseline_error=F.avg("median"),
    )
    write_table(errors_df.agg(*metrics), f"{output_dir}/quality")
    return predictions_df
