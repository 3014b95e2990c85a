"""Extract the publisher's files and folders from logged directory listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from quarterhouse.functions.http import is_success_with_content
from quarterhouse.functions.markup import decode_entities, decoded, links
from quarterhouse.functions.paths import folder_of, last_segment, sibling_url, site_of
from quarterhouse.functions.text import byte_size
from quarterhouse.operators.graphs import breadth_first_search
from quarterhouse.operators.ranking import latest_per_group
from quarterhouse.operators.skew import lookup_join
from quarterhouse.operators.timeline import Timeline, adjacent_value
from quarterhouse.session import checkpoint_rows

# Names and link text that identify links to parent directories rather than files.
NAVIGATION_NAMES = ("pub", "time.series", "pr")
PARENT_LINK_TEXT = "[To Parent Directory]"

SITE_ROOT = "/pub/time.series/"
VISIT_ORDER = ("fetched_at", "listing_id")


def is_usable() -> Column:
    """Check whether a listing request succeeded and returned a page."""
    return is_success_with_content("http_status", "html")


def extract_listed_names() -> Column:
    """Extract the distinct file names linked from ``html``, sorted by code point."""

    def is_candidate_link(link: Column) -> Column:
        return ~(link.href.startswith("?") | link.text.contains(PARENT_LINK_TEXT))

    # Filter first: decoding is expensive, and most HTML entities are in navigation links detectable without it.
    candidates = transform(F.filter(links("html"), is_candidate_link), decoded)
    names = transform(F.filter(candidates, is_candidate_link).href, last_segment)
    return sort_array(array_except(names, lit(["", *NAVIGATION_NAMES])))


def explode_file_names(listings: DataFrame) -> DataFrame:
    """Return one row per usable listing and file name, with the name's rank and URL."""
    names = listings.where(is_usable()).select(
        "listing_id", "url", posexplode(extract_listed_names()).alias("no", "name")
    )
    return names.select(
        "listing_id",
        "name",
        (col("no") + 1).alias("name_no"),
        sibling_url("url", "name").alias("file_url"),
    )


def get_listed_paths(listings: DataFrame) -> DataFrame:
    """Return one row per usable listing and file name, with its target ``file_path`` in the landing area."""
    names = listings.where(is_usable()).select(
        "folder", *VISIT_ORDER, explode(extract_listed_names()).alias("name")
    )
    return names.select(
        concat_ws("/", "folder", "name").alias("file_path"), *VISIT_ORDER
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each folder."""
    return latest_per_group(listings, ["folder"], VISIT_ORDER)


def diff_consecutive_listings(listings: DataFrame) -> DataFrame:
    """Return the file names added or removed between consecutive usable listings of each folder."""
    usable_listings = listings.where(is_usable()).select(
        "folder", *VISIT_ORDER, extract_listed_names().alias("names")
    )
    with_previous = (
        Timeline.of(usable_listings, ["folder"], VISIT_ORDER)
        .scan(earlier=adjacent_value(col("names")))
        .rows()
    )
    names_by_change = create_map(
        lit("ADDED"),
        array_except("names", "earlier"),
        lit("REMOVED"),
        array_except("earlier", "names"),
    )
    changes = with_previous.select(
        "folder", *VISIT_ORDER, explode(names_by_change).alias("change", "names")
    )
    return changes.select(
        "listing_id", explode("names").alias("name"), "folder", "fetched_at", "change"
    )


def find_unlisted_files(landed: DataFrame, listings: DataFrame) -> DataFrame:
    """Find landed files that are missing from their folder's latest usable listing."""
    sort_key = struct(*VISIT_ORDER)
    latest_ids = (
        listings.where(is_usable())
        .groupBy("folder")
        .agg(F.max(sort_key).listing_id.alias("newest_id"))
    )
    last_listed = (
        get_listed_paths(listings)
        .groupBy("file_path")
        .agg(F.max(sort_key).alias("last_listed"))
    )
    files = landed.where(col("file_path").contains("/")).select(
        "file_path",
        folder_of("file_path").alias("folder"),
        byte_size("content").alias("size_bytes"),
    )
    return (
        lookup_join(files, latest_ids, ["folder"], "inner")
        .join(last_listed, "file_path", "left")
        .where(~col("last_listed.listing_id").eqNullSafe(col("newest_id")))
        .select(
            "file_path",
            col("last_listed.fetched_at").alias("last_listed_at"),
            "size_bytes",
        )
    )


def compute_crawl_depths(listings: DataFrame) -> DataFrame:
    """Compute each logged page's link distance from its site root and its predecessor on a shortest path."""
    usable_listings = listings.where(is_usable())
    hrefs = array_distinct(transform(links("html").href, decode_entities))
    folder_hrefs = F.filter(
        hrefs, lambda href: href.startswith("/") & href.endswith("/")
    )
    edges = (
        latest_per_group(usable_listings, ["url"], VISIT_ORDER)
        .select(col("url").alias("source"), explode(folder_hrefs).alias("href"))
        .select("source", concat(site_of("source"), "href").alias("target"))
    )
    pages = checkpoint_rows(
        usable_listings.select(col("url").alias("target")).distinct()
    )
    logged_edges = lookup_join(edges, pages, ["target"], "left_semi")
    roots = pages.where(col("target").endswith(SITE_ROOT))
    reachable = breadth_first_search(
        logged_edges.unionByName(roots, allowMissingColumns=True)
    )
    return pages.toDF("url").join(
        reachable.toDF("url", "depth", "reached_from"), "url", "left"
    )
