"""Parse and audit the manually maintained JSON catalogs of trains to track."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    concat,
    count,
    flatten,
    inline,
    lit,
    map_entries,
    posexplode,
    regexp_extract,
    struct,
    transform,
    when,
    zeroifnull,
)

from tracklag.functions.evaluation import with_columns_evaluated_once
from tracklag.functions.json_text import (
    parse_json_document,
    parse_json_array,
    parse_json_object,
)
from tracklag.functions.names import history_url, page_file_name, spaces_to_underscores
from tracklag.operators.ordering import last_per_key

DEFAULT_BASE_URL = "https://rail.example"
DEFAULT_DURATION = "1y"

_ENTRY_FIELDS = (
    "train_no",
    "name",
    "type",
    "route",
    "distance_km",
    "frequency",
    "direction",
)
_ENTRY_SCHEMA = ", ".join(f"{field} string" for field in _ENTRY_FIELDS)
_CATALOG_SCHEMA = "struct<total_trains: bigint, categories: map<string, string>>"


def decode_catalogs(catalog_files: DataFrame) -> DataFrame:
    """Parse each document into a row of `readable`, `declared_total` and `entries` in source order.

    Catalogs are edited manually, so each part is parsed independently. Non-array categories are
    listed in `bad_categories`. Non-object entries have only `category` and `is_bad` populated.
    """

    def parse_entries(category: Column) -> Column:
        decoded = transform(
            category["items"], lambda item: parse_json_object(item, _ENTRY_SCHEMA)
        )
        return transform(
            decoded,
            lambda entry: struct(
                category["name"].alias("category"),
                *(entry[field].alias(field) for field in _ENTRY_FIELDS),
                entry.isNull().alias("is_bad"),
            ),
        )

    categories = transform(
        map_entries("catalog.categories"),
        lambda c: struct(
            c["key"].alias("name"), parse_json_array(c["value"]).alias("items")
        ),
    )
    decoded = with_columns_evaluated_once(
        catalog_files, catalog=parse_json_document(col("body"), _CATALOG_SCHEMA)
    )
    valid_categories = F.filter(
        "categories", lambda category: category["items"].isNotNull()
    )
    invalid_categories = F.filter(
        "categories", lambda category: category["items"].isNull()
    )
    return with_columns_evaluated_once(decoded, categories=categories).select(
        "catalog_id",
        col("catalog").isNotNull().alias("readable"),
        col("catalog.total_trains").alias("declared_total"),
        flatten(transform(valid_categories, parse_entries)).alias("entries"),
        invalid_categories["name"].alias("bad_categories"),
    )


def get_catalog_rejects(catalogs: DataFrame) -> DataFrame:
    """Return the malformed documents, categories and entries found by `decode_catalogs`."""

    def build_reject(reason: str, category: Column, entry_pos: Column) -> Column:
        return struct(
            category.alias("kind"),
            entry_pos.alias("row_pos"),
            lit(reason).alias("reason"),
        )

    def build_entry_reject(entry: Column, entry_pos: Column) -> Column:
        return when(
            entry["is_bad"], build_reject("bad_entry", entry["category"], entry_pos)
        )

    nested_rejects = concat(
        transform(
            "bad_categories", lambda name: build_reject("bad_category", name, lit(None))
        ),
        array_compact(transform("entries", build_entry_reject)),
    )
    document_reject = array(build_reject("bad_json", lit(None), lit(None)))
    rejects = when(col("readable"), nested_rejects).otherwise(document_reject)
    return catalogs.select(col("catalog_id").alias("source"), inline(rejects))


def explode_catalog_entries(catalogs: DataFrame) -> DataFrame:
    """Return one row per `decode_catalogs` entry; `entry_pos` does not reset between categories."""
    exploded = catalogs.select(
        "catalog_id", posexplode("entries").alias("entry_pos", "entry")
    )
    return exploded.select("catalog_id", "entry_pos", "entry.*").drop("is_bad")


def get_catalog_trains(catalogs: DataFrame) -> DataFrame:
    """Return one row per train with the underscored name and category of its last complete entry."""
    return _get_last_complete_entries(catalogs).select(
        "train_no",
        spaces_to_underscores(col("name")).alias("name"),
        "category",
        "n_entries",
    )


def get_declared_frequencies(catalogs: DataFrame) -> DataFrame:
    """Parse each train's runs per week from its last complete entry; null if unrecognized."""
    frequency = col("frequency")
    runs_per_week = (
        when(frequency == "Daily", 7)
        .when(frequency == "Weekly", 1)
        .otherwise(
            regexp_extract(frequency, r"^([1-7]) days/week\z", 1).try_cast("int")
        )
    )
    entries = _get_last_complete_entries(catalogs, "frequency")
    return entries.select("train_no", runs_per_week.alias("declared_per_week"))


def _get_last_complete_entries(catalogs: DataFrame, *extra_fields: str) -> DataFrame:
    complete = (
        explode_catalog_entries(catalogs)
        .select(
            "train_no", "name", "category", "catalog_id", "entry_pos", *extra_fields
        )
        .dropna(subset=["train_no", "name"])
    )
    n_entries = count("*").alias("n_entries")
    return last_per_key(complete, ["train_no"], ["catalog_id", "entry_pos"], n_entries)


def audit_catalogs(catalogs: DataFrame) -> DataFrame:
    """Count total, incomplete and overridden entries per document and check its declared total."""
    retained_counts = (
        _get_last_complete_entries(catalogs)
        .groupBy("catalog_id")
        .agg(count("*").alias("n_winning"))
    )
    complete = F.filter(
        "entries", lambda e: e["train_no"].isNotNull() & e["name"].isNotNull()
    )
    n_entries = zeroifnull(array_size("entries")).cast("bigint")
    n_complete = zeroifnull(array_size(complete))
    return catalogs.join(retained_counts, "catalog_id", "left").select(
        "catalog_id",
        "readable",
        "declared_total",
        n_entries.alias("n_entries"),
        (n_entries - n_complete).alias("n_incomplete"),
        (n_complete - zeroifnull("n_winning")).alias("n_overridden"),
        (col("declared_total") == n_entries).alias("total_matches"),
    )


def build_history_requests(
    trains: DataFrame,
    pages: DataFrame,
    base_url: str = DEFAULT_BASE_URL,
    duration: str = DEFAULT_DURATION,
) -> DataFrame:
    """Build each train's history `url` and `file_name`; `pending` if `pages` has no exact match."""
    name, train_no = col("name"), col("train_no")
    requests = trains.select(
        "train_no",
        history_url(name, train_no, base_url, duration).alias("url"),
        page_file_name(name, train_no).alias("file_name"),
    )
    stored_pages = pages.select("file_name", lit(True).alias("stored"))
    return requests.join(stored_pages, "file_name", "left").select(
        "train_no", "url", "file_name", col("stored").isNull().alias("pending")
    )
