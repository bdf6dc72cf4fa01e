"""Replace PII with surrogates that keep the text natural and preserve referential integrity.

Each entity maps to one surrogate across the corpus, regardless of spelling, and surrogates are
unique within an entity kind. A surrogate never matches a real value elsewhere in the corpus, except
that listed given names are swapped with each other. These constraints are enforced with joins, so
the entity table is never collected.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    inline,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from skyledger.llm.corpus import unwrap_rows, sanitize_utf8, wrap_rows
from skyledger.llm.entities import PII_PREFILTER_PATTERN, Entity, find_mentions
from skyledger.llm.surrogates import format_like_original, surrogate
from skyledger.llm.tasks import ship_package
from skyledger.operators.skew import salted_lookup
from skyledger.session import materialize

_ENTITY_SCHEMA = "struct<kind string, gender string, value string>"
_ARROW_ENTITY_TYPE = pa.struct([(field, pa.string()) for field in Entity._fields])
_ARROW_MENTIONS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "entity": _ARROW_ENTITY_TYPE})
)
_CANDIDATES_SCHEMA = f"entity {_ENTITY_SCHEMA}, draws array<string>"
_SPANS_SCHEMA = "array<struct<start int, end int, kind string>>"


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Return all rows and columns of ``docs``, with PII in the text replaced by surrogates.

    Null texts and texts without PII are unchanged. The result is deterministic for a given ``key``
    and corpus; keep the key secret, since anyone who has it can test guesses at the original
    values. Only texts that contain PII are written to scratch storage and shuffled.
    """
    return unwrap_rows(_replaced(docs, key), col("text"))


def pseudonymization_report(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the new ``text`` and the original's ``replaced`` spans and their kinds."""
    return _replaced(docs.select("doc_id", "text"), key).select(
        "row.doc_id", "text", "replaced"
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return an ``entity`` to ``surrogate`` mapping for a table of distinct entities.

    Candidates are generated for each entity, and those that match a real value or an already
    assigned surrogate are rejected. On a collision, the smallest entity gets the surrogate.
    Unassigned entities retry with twice as many candidates in each iteration.
    """
    ship_package(entities.sparkSession)
    pending = entities = materialize(entities.select("entity"), "entities")
    kind = col("entity.kind").alias("kind")
    real_values = entities.select(kind, col("entity.value").alias("surrogate"))
    reserved = real_values.filter("kind != 'given_name'")
    assigned = None
    for iteration in count():
        generate = partial(
            _generate_candidates, key, range(2**iteration - 1, 2 ** (iteration + 1) - 1)
        )
        newly_assigned = (
            pending.mapInArrow(generate, _CANDIDATES_SCHEMA)
            .select("entity", kind, posexplode("draws").alias("attempt", "surrogate"))
            .filter("surrogate != entity.value")
            .join(reserved, reserved.columns, "left_anti")
            .groupBy("entity")
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy(kind, "surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        newly_assigned = materialize(newly_assigned, "surrogates")
        assigned = (
            newly_assigned if assigned is None else assigned.union(newly_assigned)
        )
        reserved = reserved.union(newly_assigned.select(reserved.columns))
        pending = materialize(
            pending.join(newly_assigned, "entity", "left_anti"), "entities"
        )
        if pending.isEmpty():
            break
    return assigned.select("entity", "surrogate")


def _replaced(docs: DataFrame, key: bytes) -> DataFrame:
    """Return the wrapped ``row``, its pseudonymized ``text`` and the ``replaced`` spans."""
    ship_package(docs.sparkSession)
    rows = wrap_rows(docs, _mentions_column(sanitize_utf8()).alias("mentions"))
    pii_rows = rows.filter(size("mentions") > 0)
    pii_rows = materialize(
        pii_rows.withColumn("row_no", monotonically_increasing_id()), "pii"
    )

    mentions = pii_rows.select("row_no", inline("mentions"))
    mapping = assign_surrogates(mentions.select("entity").distinct(), key)
    edit = struct("start", "end", col("entity.kind").alias("kind"), "surrogate")
    edits = (
        salted_lookup(
            mentions, "row_no", ["entity"], lambda keys: keys.join(mapping, "entity")
        )
        .groupBy("row_no")
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )
    rewritten = pii_rows.join(edits, "row_no").select(
        "row",
        arrow_udf(_apply_replacements, "string")(
            sanitize_utf8("row.text"), "edits"
        ).alias("text"),
        transform("edits", lambda edit: edit.dropFields("surrogate")).alias("replaced"),
    )
    clean_rows = rows.filter(size("mentions") == 0)
    return rewritten.union(
        clean_rows.select("row", "row.text", array().cast(_SPANS_SCHEMA))
    )


def _mentions_column(text: Column) -> Column:
    detect_udf = arrow_udf(
        _detect_mentions, f"array<struct<start int, end int, entity {_ENTITY_SCHEMA}>>"
    )
    # Mark the UDF nondeterministic so Spark doesn't evaluate it in both a filter and a projection.
    return detect_udf.asNondeterministic()(text)


def _detect_mentions(texts: pa.Array) -> pa.Array:
    prefilter_hits = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).to_pylist()
    mentions = [
        find_mentions(texts[i].as_py()) if hit else []
        for i, hit in enumerate(prefilter_hits)
    ]
    return pa.array(mentions, _ARROW_MENTIONS_TYPE)


def _generate_candidates(
    key: bytes, attempts: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entities = (Entity(**fields) for fields in batch["entity"].to_pylist())
        candidates = [
            [surrogate(key, entity, attempt) for attempt in attempts]
            for entity in entities
        ]
        yield batch.append_column("draws", pa.array(candidates, pa.list_(pa.string())))


def _apply_replacements(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def apply_edits(text: str, text_edits: list[dict]) -> str:
        parts, offset = [], 0
        for start, end, kind, replacement in map(dict.values, text_edits):
            parts += [
                text[offset:start],
                format_like_original(kind, replacement, text[start:end]),
            ]
            offset = end
        return "".join(parts) + text[offset:]

    return pa.array(map(apply_edits, texts.to_pylist(), edits.to_pylist()), pa.string())
