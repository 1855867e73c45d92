"""Read captured API responses stored one per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.functions.columns import case_when, project

# Record ID column for each resource that is not keyed by patient.
RECORD_ID_COLUMNS = {
    "coverage": "policyid",
    **dict.fromkeys(["appointment", "encounter", "office_visit"], "encounterid"),
    **dict.fromkeys(
        ["medication", "lab_order", "lab_report", "referral", "transcription"],
        "recordid",
    ),
    **dict.fromkeys(["slot", "practitioner", "pharmacy", "location"], "recordid"),
}

# Resources whose response is a JSON array; all others return an object.
ARRAY_RESOURCES = (
    "surgical medical social gyn ob immunization allergy problem document slot".split()
)


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<resource>/<record id>[anything].json`` into the ``api_payloads`` schema.

    Each file holds one payload, which may span multiple lines. Its path identifies the capture, and its modification
    time is the capture timestamp. A zero-byte file yields an empty payload with a null timestamp.
    """
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    non_empty_df = project(
        files_df,
        path=_normalise_uri("_metadata.file_path"),
        capturedat=F.col("modificationTime").cast("timestamp_ntz"),
        payload=F.col("content").cast("string"),
    )
    # Spark skips empty files when scanning, so recover them from its file listing.
    empty_df = project(
        _list_input_files(files_df), path=_normalise_uri("path"), payload=F.lit("")
    ).join(non_empty_df, "path", "left_anti")
    resource, file_name = (
        F.element_at(F.split("path", "/"), index) for index in (-2, -1)
    )
    record_id = F.regexp_extract(file_name, r"\A[0-9]+", 0).try_cast("bigint")
    id_column = case_when(
        [
            (resource == resource_name, column)
            for resource_name, column in RECORD_ID_COLUMNS.items()
        ],
        "patientid",
    )
    return project(
        non_empty_df.unionByName(empty_df, allowMissingColumns=True),
        "capturedat payload",
        captureid=F.xxhash64("path"),
        resource=resource,
        **{
            column: F.when(id_column == column, record_id)
            for column in ("patientid", *RECORD_ID_COLUMNS.values())
        },
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file, parallelized from Spark's file index without leaving the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    string_encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_rdd = spark._jsc.sc().parallelize(
        input_files, spark.sparkContext.defaultParallelism, string_encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, string_encoder).toDF(), spark
    ).toDF("path")


def _normalise_uri(path: str) -> Column:
    return F.regexp_replace(path, ":///", ":/")
