"""Anomaly explorer: the latest flags matching a filter, with the total match count."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_date,
    when,
    xxhash64,
)

from skyledger import schemas
from skyledger.functions.clock import format_minute, parse_date, to_local_time
from skyledger.functions.labels import direction, is_weak_detector, variable_label
from skyledger.measures import SCORED_VARIABLES
from skyledger.models.dimensions import with_valid_timezone
from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.skew import SALTED_KEY_COLUMN, bloom_prefilter, salted_lookup
from skyledger.schemas import FLAG_KEY

PAGE_SIZE = 500
SIGNS = ("any", "high", "low")


def _newest_first() -> list[Column]:
    return [desc("hour_ts_utc"), asc("location_id"), asc("variable")]


@dataclass(frozen=True)
class FlagFilter:
    """Filter criteria for anomaly flags. None disables a criterion; both dates are inclusive."""

    location_id: str | None = None
    variable: str | None = None
    date_from: date | None = None
    date_to: date | None = None
    sign: str = "any"

    def __post_init__(self):
        if self.variable not in (None, *SCORED_VARIABLES):
            raise ValueError(
                f"the variable must be one of {SCORED_VARIABLES}: {self.variable!r}"
            )
        if self.sign not in SIGNS:
            raise ValueError(f"the sign must be one of {SIGNS}: {self.sign!r}")

    def apply(self, flags: DataFrame) -> DataFrame:
        if self.location_id is not None:
            flags = flags.filter(col("location_id") == self.location_id)
        if self.variable is not None:
            flags = flags.filter(col("variable") == self.variable)
        if self.date_from is not None:
            flags = flags.filter(to_date("hour_ts_utc") >= self.date_from)
        if self.date_to is not None:
            flags = flags.filter(to_date("hour_ts_utc") <= self.date_to)
        if self.sign != "any":
            flags = flags.filter(direction("z_score") == self.sign)
        return flags


def search_flags(
    flags: DataFrame,
    locations: DataFrame,
    flag_filter: FlagFilter = FlagFilter(),
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the latest ``limit`` matching flags with row numbers and display labels.

    ``total`` counts all matches. The first and last flag dates cover the unfiltered mart, so
    users can see which date range is available to filter on.
    """
    matching_flags = flag_filter.apply(flags)
    day = to_date("hour_ts_utc")
    date_range = struct(
        F.min(day).alias("first_flag_date"), F.max(day).alias("last_flag_date")
    )
    # Apply the limit before numbering, so the unpartitioned window holds at most `limit` rows.
    page = matching_flags.orderBy(_newest_first()).limit(limit)
    return (
        page.withColumn("row_no", row_number().over(Window.orderBy(_newest_first())))
        .join(with_valid_timezone(locations), "location_id")
        .withColumn("span", flags.select(date_range).scalar())
        .select(
            "row_no",
            *schemas.ANOMALY.names,
            "city_name",
            format_minute(to_local_time("hour_ts_utc", "zone")).alias("hour_local"),
            variable_label("variable").alias("variable_label"),
            is_weak_detector("variable").alias("weak"),
            matching_flags.select(F.count("*")).scalar().alias("total"),
            "span.*",
        )
    )


def build_explorer_responses(
    requests: DataFrame, flags: DataFrame, limit: int = PAGE_SIZE, skim: bool = False
) -> DataFrame:
    """Return the latest ``limit`` matching flags and the match count for each explorer request.

    A request that is rejected or matches nothing gets a single row with ``row_no`` 0.

    Joining requests directly to their matches would be a many-to-many join of two growing tables.
    Instead, each (location, variable, sign) filter is a ``list`` key whose flags are ranked newest
    first, so a date range maps to a contiguous range of positions. Daily counts give that range's
    offset and length, and only the positions on the page are joined. The cost therefore scales
    with the number of flags plus the number of rows returned.

    ``skim`` applies a Bloom filter to drop most unrequested lists before any shuffle, at the cost
    of an extra scan of ``requests``. It does not change the result.
    """
    parsed_requests = _parse_requests(requests)
    exploded_flags = _explode_flags_to_lists(flags)
    if skim:
        exploded_flags = bloom_prefilter(exploded_flags, parsed_requests.select("list"))
    running_window = Window.partitionBy("list").orderBy(desc("day"))
    daily_counts = (
        exploded_flags.groupBy("list", "day")
        .count()
        .withColumn("newer", F.sum("count").over(running_window) - col("count"))
    )
    # Pages start on a day boundary, so only the top `limit` flags of each day can be returned.
    ranked_flags = (
        top_n_per_group(
            exploded_flags, ["list", "day"], _newest_first(), limit, "place"
        )
        .join(daily_counts, ["list", "day"])
        .select(
            "list",
            (col("newer") + col("place")).alias("position"),
            *FLAG_KEY,
            "z_score",
        )
    )
    counts_by_list = daily_counts.groupBy("list").agg(
        collect_list(struct("day", "count")).alias("days")
    )

    def lookup_responses(request_keys: DataFrame) -> DataFrame:
        first_day = col("first")
        last_day = col("last")
        total = when(
            isnotnull("list"),
            _count_flags_on_days(lambda day: day.between(first_day, last_day)),
        )
        position_ranges = request_keys.join(counts_by_list, "list", "left").select(
            SALTED_KEY_COLUMN,
            "list",
            total.alias("total"),
            _count_flags_on_days(lambda day: day > last_day).alias("skipped"),
        )
        page_size = least(coalesce("total", lit(0)), lit(limit)).cast("int")
        status = when(isnull("total"), "rejected").otherwise("ok")
        return (
            position_ranges.withColumn(
                "row_no", explode(sequence(least(page_size, lit(1)), page_size))
            )
            .withColumn("position", _list_position())
            .join(ranked_flags, ["list", "position"], "left")
            .select(
                SALTED_KEY_COLUMN,
                "row_no",
                status.alias("status"),
                "total",
                *FLAG_KEY,
                "z_score",
            )
        )

    return salted_lookup(
        parsed_requests, "request_id", ["list", "first", "last"], lookup_responses
    )


def _list_position() -> Column:
    """Return a page row's position in its list.

    Empty pages get hashed, non-positive positions that match no flag and avoid join key skew.
    """
    unmatched_position = -pmod(xxhash64(SALTED_KEY_COLUMN), lit(2**31))
    return when(col("row_no") > 0, col("skipped") + col("row_no")).otherwise(
        unmatched_position
    )


def _list_key(location_id: Column, variable: Column, sign: Column) -> Column:
    return struct(
        location_id.alias("location"), variable.alias("variable"), sign.alias("sign")
    )


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Parse explorer requests into a ``list`` key (null if invalid) and ``first``/``last`` dates."""
    sign = coalesce("z_sign", lit("any"))
    is_valid = (
        (isnull("variable") | col("variable").isin(*SCORED_VARIABLES))
        & sign.isin(*SIGNS)
        & (isnull("date_from") | parse_date("date_from").isNotNull())
        & (isnull("date_to") | parse_date("date_to").isNotNull())
    )
    return requests.filter(col("page") == "explorer").select(
        "request_id",
        when(is_valid, _list_key(col("location_id"), col("variable"), sign)).alias(
            "list"
        ),
        coalesce(parse_date("date_from"), to_date(lit(str(date.min)))).alias("first"),
        coalesce(parse_date("date_to"), to_date(lit(str(date.max)))).alias("last"),
    )


def _explode_flags_to_lists(flags: DataFrame) -> DataFrame:
    """Explode each flag into eight rows, one per ``list`` key it matches, and add its ``day``."""
    wildcard = lit(None).cast("string")
    list_keys = [
        _list_key(location_id, variable, sign)
        for location_id in (col("location_id"), wildcard)
        for variable in (col("variable"), wildcard)
        for sign in (direction("z_score"), lit("any"))
    ]
    return flags.select(
        *FLAG_KEY,
        "z_score",
        to_date("hour_ts_utc").alias("day"),
        explode(array(*list_keys)).alias("list"),
    )


def _count_flags_on_days(predicate: Callable[[Column], Column]) -> Column:
    """Sum the flag counts in a list's ``days`` array for the days that satisfy ``predicate``."""
    zero = lit(0).cast("long")
    counts = F.filter("days", lambda entry: predicate(entry["day"]))["count"]
    return coalesce(aggregate(counts, zero, lambda acc, count: acc + count), zero)
