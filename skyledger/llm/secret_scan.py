"""Detect credentials and distinguish live ones from examples by how widely they are shared.

Regex patterns find candidates, then distinct repositories and owners are counted per candidate hash
across the corpus. A value shared by many owners was copied from documentation, while a
random-looking value with a single owner is probably a real credential. Values are hashed as they
are extracted, so plaintext is never shuffled or stored. Only built-in Spark SQL functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from skyledger.llm.arrays import let, find_matches
from skyledger.llm.corpus import doc_id, text_or_empty
from skyledger.operators.skew import salted_lookup
from skyledger.session import materialize

# A value is classified as an example if it has at least this many owners, or appears in at least
# this many repositories and has more than one owner.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 10

_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|x{6}"
_MIN_DISTINCT_CHARS = 6


@dataclass(frozen=True)
class SecretKind:
    """A regex pattern, the capture group for the secret value and a predicate to validate it."""

    name: str
    pattern: str
    accepts: Callable[[Column], Column]
    group: int = 0


BASE_SECRET_KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda value: length(value) >= 8,
        group=2,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]+", lambda value: length(value) >= 16),
    SecretKind("hex", r"[0-9a-f]{32,}", lambda value: lit(True)),
)

# Any other long mix of letters and digits. This is a weak signal, so reporting depends on ownership.
OWNED_SECRET_KIND = SecretKind(
    "owned",
    r"(?<!\w)\w{24,}",
    lambda value: (regexp_count(value, lit("[A-Za-z][0-9]")) >= 3)
    & ~value.rlike("[0-9a-f]{32}|AKIA[A-Z0-9]{12}"),
)
SECRET_KINDS = (*BASE_SECRET_KINDS, OWNED_SECRET_KIND)


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return ``doc_id`` and a ``findings`` array for each row, empty for a clean or null text.

    Each finding has ``start``, ``kind`` and ``end`` (the full match, as zero-based code point
    offsets with an exclusive end), ``value_sha256``, ``n_owners``, ``n_repositories`` and a
    ``verdict``: ``example`` if widely copied, otherwise ``placeholder`` if it doesn't look random,
    otherwise ``live`` for one owner and ``shared`` for a few. Findings are sorted by start, then by
    position in ``SECRET_KINDS``. Findings for ``BASE_SECRET_KINDS`` are always reported; those for
    ``OWNED_SECRET_KIND`` are reported only if live or shared.

    Nulls in ``owner_col`` or ``repository_col`` count as a single owner or repository.
    """
    candidates = docs.select(
        monotonically_increasing_id().alias("row_no"),
        doc_id(),
        col(owner_col).alias("owner"),
        col(repository_col).alias("repository"),
        text_or_empty().alias("text"),
    )
    matches = concat(*(_find_candidates(col("text"), kind) for kind in SECRET_KINDS))
    candidates = materialize(
        candidates.withColumn("found", matches).drop("text"), "secrets"
    )

    spans = _resolve_spans(candidates)
    owner_counts = count_secret_owners(spans)
    spans = salted_lookup(
        spans,
        "row_no",
        ["value_sha256"],
        lambda keys: keys.join(owner_counts, "value_sha256"),
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repositories >= example_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(~col("looks_random"), "placeholder")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    sort_keys = ("start", "rank", "kind", "end")
    finding = struct(
        *sort_keys, "value_sha256", n_owners, n_repositories, verdict.alias("verdict")
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda x: x.dropFields("rank")
    )
    findings = (
        spans.filter(
            (col("kind") != OWNED_SECRET_KIND.name) | verdict.isin("live", "shared")
        )
        .groupBy("row_no")
        .agg(sorted_findings.alias("findings"))
    )
    return candidates.join(findings, "row_no", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def count_secret_owners(spans: DataFrame) -> DataFrame:
    """Compute ``n_owners`` and ``n_repositories`` per ``value_sha256``, in stages to limit skew."""
    occurrences = spans.select("value_sha256", "owner", "repository").distinct()
    return (
        occurrences.groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )


def _find_candidates(text: Column, kind: SecretKind) -> Column:
    """Return all matches, accepted or not, each with its end offset relative to the previous end."""

    def build_candidate(match: Column, gap: Column, index: Column) -> Column:
        value = regexp_extract(match, kind.pattern, kind.group) if kind.group else match
        has_varied_chars = (
            size(array_distinct(find_matches(value, "."))) >= _MIN_DISTINCT_CHARS
        )
        return struct(
            lit(SECRET_KINDS.index(kind)).alias("rank"),
            lit(kind.name).alias("kind"),
            index.alias("index"),
            (length(gap) + length(match)).alias("advance"),
            length(match).alias("length"),
            when(kind.accepts(value), sha2(value, 256)).alias("value_sha256"),
            (has_varied_chars & ~value.rlike(_PLACEHOLDER_PATTERN)).alias(
                "looks_random"
            ),
        )

    def build_candidates(matches: Column) -> Column:
        return let(
            when(size(matches) > 0, split(text, kind.pattern)),
            lambda gaps: transform(
                matches, lambda match, i: build_candidate(match, gaps[i], i)
            ),
        )

    return let(find_matches(text, kind.pattern), build_candidates)


def _resolve_spans(candidates: DataFrame) -> DataFrame:
    """Return one row per accepted match, with absolute ``start`` and ``end`` offsets."""
    end = F.sum("advance").over(Window.partitionBy("row_no", "rank").orderBy("index"))
    return (
        candidates.select("row_no", "owner", "repository", inline("found"))
        .withColumns({"start": end - col("length"), "end": end})
        .filter(col("value_sha256").isNotNull())
    )
