"""Predict the dictionary item for a free-text problem name, using already coded problems as training data.

The model is a table that maps each feature (the ``clue`` column) to its most frequent item. A name yields three
levels of features: the full name, its character n-grams, which are robust to typos and extra words, and an empty
fallback feature shared by all names. The prediction is a weighted vote at the most specific level that has a
known feature.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import is_true, alias_columns, project
from chartloom.functions.json_values import json_object
from chartloom.functions.records import filter_not_deleted
from chartloom.functions.text import has_text
from chartloom.operators.joins import lookup_required, lookup_summary
from chartloom.sources.sinks import write_table
from chartloom.sources.snapshot import SnapshotOrFolder, open_snapshot
from chartloom.sources.storage import resolve_output_dir

_ANY_NAME, _FRAGMENT, _WHOLE_NAME = range(3)
_NGRAM_LENGTH = 5

# Coded rows whose id is divisible by this value are held out to measure accuracy.
_HOLDOUT_MODULUS = 5


def _normalised_name() -> Column:
    return F.lower(F.trim("name"))


def _extract_features() -> Column:
    """Explode ``text`` into one ``(level, clue)`` row per feature."""
    padded = F.concat(F.lit(" "), "text", F.lit(" "))
    ngrams = F.array_distinct(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{_NGRAM_LENGTH}}}))"), 1)
    )
    base_features = [
        json_object(level=F.lit(_WHOLE_NAME), clue="text"),
        json_object(level=F.lit(_ANY_NAME), clue=F.lit("")),
    ]
    return F.inline(
        F.concat(
            F.transform(ngrams, lambda x: json_object(level=F.lit(_FRAGMENT), clue=x)),
            F.array(*base_features),
        )
    )


def fit_coding_model(train_df: DataFrame) -> DataFrame:
    """Fit on ``(name, itemid)`` rows and return each feature's ``item``, ``precision`` and voting ``weight``."""
    name_counts = train_df.groupBy(_normalised_name().alias("text"), "itemid").count()
    uses = F.col("uses")
    precision = F.max(uses) / (F.sum(uses) + 1)
    return (
        name_counts.select("itemid", "count", _extract_features())
        .groupBy("level", "clue", "itemid")
        .agg(F.sum("count").alias("uses"))
        .groupBy("level", "clue")
        .agg(
            *alias_columns(
                item=F.max_by("itemid", F.struct(uses, "itemid")),
                precision=precision,
                weight=precision / F.count("*"),
            )
        )
    )


def predict_problem_codes(problems: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_itemid`` and ``confidence`` based on ``name``. Each distinct normalised name is scored once."""
    texts = problems.withColumn("text", _normalised_name()).withColumn(
        "spelling", F.sha2("text", 256)
    )
    votes = (
        texts.select("spelling", "text")
        .distinct()
        .select("spelling", _extract_features())
        .transform(
            lookup_required,
            model,
            ["level", "clue"],
            ["level", "clue"],
            "item precision weight",
        )
        .groupBy("spelling", "level", "item")
        .agg(
            F.sum(F.col("weight").cast("decimal(18,12)")).alias("votes"),
            F.max("precision").alias("precision"),
        )
    )
    top_item = F.max_by(
        F.struct("item", "precision"), F.struct("level", "votes", "item")
    )
    best_matches = votes.groupBy("spelling").agg(top_item.alias("best"))
    predictions = lookup_summary(
        texts,
        best_matches,
        "spelling",
        "spelling",
        predicted_itemid="best.item",
        confidence="best.precision",
    )
    return predictions.drop("text", "spelling")


def problem_coding_model(
    spark: SparkSession, source: SnapshotOrFolder, output: str | None = None
) -> DataFrame:
    """Predict an item for every uncoded live problem and for a 20% holdout of the coded ones.

    Writes the ``model``, ``predictions`` and ``quality`` (holdout accuracy) tables.
    """
    output_dir = resolve_output_dir(spark, output, "problem_coding_model")
    valid_df = filter_not_deleted(open_snapshot(spark, source)["problemlist"]).filter(
        F.isnotnull("id") & has_text("name")
    )
    problems = project(
        valid_df, "id name", itemid=F.when(F.col("itemid") > 0, F.col("itemid"))
    )
    is_training = F.isnotnull("itemid") & (F.col("id") % _HOLDOUT_MODULUS != 0)
    model = write_table(
        fit_coding_model(problems.filter(is_training)), f"{output_dir}/model"
    )
    predictions = write_table(
        predict_problem_codes(problems.filter(~is_training), model).drop("name"),
        f"{output_dir}/predictions",
    )
    num_correct = F.count_if(is_true(F.col("itemid") == F.col("predicted_itemid")))
    metrics = alias_columns(
        held_out=F.count("itemid"),
        accuracy=F.try_divide(num_correct, F.count("itemid")),
    )
    write_table(predictions.agg(*metrics), f"{output_dir}/quality")
    return predictions
