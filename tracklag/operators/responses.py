"""Process the external downloader's logs of page and weather service responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    trim,
    when,
    zeroifnull,
)

from tracklag.functions.evaluation import with_columns_evaluated_once
from tracklag.functions.http import classify_status, is_success
from tracklag.functions.json_text import parse_json_document
from tracklag.operators.joins import salted_join
from tracklag.operators.ordering import first_per_key, running_total

ARRIVAL_ORDER = ("fetched_at", "response_id")

_LOG_LINE_SCHEMA = (
    "struct<response_id: bigint, train_no: string, fetched_at: timestamp_ntz, http_status: int,"
    " redirect_to: string, body_file: string>"
)


def parse_response_logs(lines: DataFrame) -> DataFrame:
    """Parse downloader logs loaded with `read_lines`, skipping blank lines.

    Each line is a JSON object with `response_id`, `train_no` and `fetched_at` (timezone-naive UTC),
    and optionally `http_status`, `redirect_to` and `body_file`, which is returned as `file_path`.
    `source` and `row_pos` identify the log file and line. Malformed lines have a reject `reason`
    and null response fields.
    """
    entry = parse_json_document(col("line"), _LOG_LINE_SCHEMA, exact_types=True)
    decoded = with_columns_evaluated_once(lines.filter(trim("line") != ""), entry=entry)
    required_fields = ("response_id", "train_no", "fetched_at")
    is_complete = expr(
        " AND ".join(f"entry.{name} IS NOT NULL" for name in required_fields)
    )
    return (
        decoded.withColumn("entry", when(is_complete, col("entry")))
        .withColumn("reason", when(col("entry").isNull(), "bad_line"))
        .selectExpr("file_path AS source", "line_pos AS row_pos", "entry.*", "reason")
        .withColumnRenamed("body_file", "file_path")
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by `response_id` and null out the body of unsuccessful responses."""
    body = when(is_success(col("http_status")), col("body"))
    return responses.withColumn("body", body).dropDuplicates(["response_id"])


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Keep only the 2xx responses."""
    return responses.filter(is_success(col("http_status")))


def get_first_success_ids(responses: DataFrame) -> DataFrame:
    """Return the `response_id` of each train's earliest 2xx response, without reading bodies."""
    successes = filter_successful_responses(responses).select(
        "train_no", *ARRIVAL_ORDER
    )
    return first_per_key(successes, ["train_no"], ARRIVAL_ORDER).drop("fetched_at")


def select_responses_by_id(responses: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Join the successful responses to `selected_ids` on `response_id` and deduplicate."""
    return (
        filter_successful_responses(responses)
        .join(selected_ids, "response_id")
        .dropDuplicates(["response_id"])
    )


def classify_attempts(
    page_responses: DataFrame, weather_responses: DataFrame
) -> DataFrame:
    """Label each response with its `outcome` and its `attempt` number per service and train."""
    common_columns = ["response_id", "train_no", "fetched_at", "http_status"]
    pages = page_responses.select(
        lit("page").alias("service"), *common_columns, "redirect_to"
    )
    weather = weather_responses.select(lit("weather").alias("service"), *common_columns)
    responses = pages.unionByName(weather, allowMissingColumns=True).distinct()
    attempts = running_total(
        responses, ["service", "train_no"], ARRIVAL_ORDER, lit(1), "attempt"
    )
    outcome = classify_status(col("http_status"))
    return attempts.select(
        "service",
        "response_id",
        "train_no",
        "http_status",
        outcome.alias("outcome"),
        when(outcome == "redirect", col("redirect_to")).alias("redirect_to"),
        col("attempt").cast("int"),
    )


def resolve_fetch_outcomes(requests: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Resolve each page request from its first success, falling back to its latest response.

    `status` is `skipped`, `fetched`, `redirect`, `failed` or `pending`. Fetched rows have the
    page length in `n_chars`; the body is not returned.
    """
    is_successful = is_success(col("http_status"))
    n_chars = when(is_successful, zeroifnull(length("body"))).cast("bigint")
    response = struct("response_id", "http_status", n_chars.alias("n_chars"))
    sort_key = struct(*ARRIVAL_ORDER)
    response_per_train = page_responses.groupBy("train_no").agg(
        coalesce(
            min_by(response, when(is_successful, sort_key)),
            max_by(response, when(~is_successful, sort_key)),
        ).alias("answer")
    )
    resolved = requests.join(response_per_train, "train_no", "left").withColumn(
        "answer", when(col("pending"), col("answer"))
    )
    status = (
        when(~col("pending"), "skipped")
        .when(col("answer").isNull(), "pending")
        .when(is_success(col("answer.http_status")), "fetched")
        .otherwise(classify_status(col("answer.http_status")))
    )
    return resolved.select(
        "train_no",
        "url",
        "file_name",
        status.alias("status"),
        "answer.response_id",
        "answer.n_chars",
    )


def with_train_status(page_responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Replace each response body with its SHA-256 `digest` and add the train's fetch status."""
    digests = page_responses.withColumn("digest", sha2("body", 256)).drop("body")
    statuses = outcomes.select("train_no", col("status").alias("train_status"))
    joined = salted_join(digests, statuses, ["train_no"], ["response_id"], "left")
    return joined.select(*digests.columns, "train_status")
