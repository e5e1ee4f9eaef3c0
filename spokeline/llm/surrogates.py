"""Pseudonymize PII with keyed surrogates of the same type, so that the text still reads naturally.

Names and identifiers are resolved across the whole corpus: the mapping from values to surrogates is
one-to-one, and no surrogate collides with a value detected in any text.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.identifiers import IDENTIFIER_TYPE_BY_NAME, IDENTIFIER_TYPES
from spokeline.llm.person_names import (
    NAME_PREFILTER_PATTERN,
    find_name_mentions,
    generate_name_surrogate,
    render_name,
)
from spokeline.llm.tasks import (
    ArrowColumns,
    KernelOutput,
    Materializer,
    make_batch_udf,
    map_slices,
    scratch_tables,
    temp_column_name,
    text_column,
)
from spokeline.scratch import broadcast_if_small

PERSON = "person"

_MENTION_DDL = "text_key BINARY, start LONG, end LONG, kind STRING, mention STRING, value STRING, role STRING"
_REWRITTEN_TEXT_DDL = "STRUCT<text: STRING, entities: ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>>"
_ENTITY_STRUCT = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_PREFILTER_PATTERNS = {
    **{kind.name: kind.hint for kind in IDENTIFIER_TYPES},
    PERSON: NAME_PREFILTER_PATTERN,
}


def replace_personal_data(
    docs: DataFrame,
    secret: bytes,
    text_col: str = "text",
    entities_col: str = "entities",
) -> DataFrame:
    """Replace PII with surrogates and add an entities column with their `kind`, `start` and `end` in the new text.

    Detects names; email, IP and MAC addresses; phone, card, bank account and social security numbers;
    credentials, web tokens and private keys. Surrogates preserve the gender, script, capitalization,
    grouping and checksum validity of the original. They are deterministic for a given secret, so anyone
    with the secret can verify guesses of the original values.

    Texts are scanned in full regardless of length. Null, empty and PII-free texts are returned unchanged
    with no entities. No rows are dropped, and identical texts produce identical output. An existing
    `entities_col` column is overwritten, and other columns are preserved.
    """
    if not secret:
        raise ValueError("Surrogates need a secret")
    spark = docs.sparkSession
    text = text_column(text_col)
    key_col = temp_column_name()
    edits_col = temp_column_name()
    text_key = F.unhex(F.sha2(text, 256))
    # These scratch tables contain raw PII and are deleted as soon as the edits are computed.
    with scratch_tables(spark, "surrogates") as materialize:
        keyed_texts = docs.select(text_key.alias("text_key"), text.alias("text"))
        mentions = materialize(
            map_slices(
                keyed_texts, partial(_detect_mentions, secret), _MENTION_DDL, "text"
            ).distinct()
        )
        replacement = make_batch_udf(spark, _render_replacements, "STRING")(
            "mention", "kind", "role", "surrogate"
        )
        edits_by_text = broadcast_if_small(
            mentions.join(
                assign_surrogates(mentions, secret, materialize), ["kind", "value"]
            )
            .withColumn("replacement", replacement)
            .groupBy(F.col("text_key").alias(key_col))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(start, end, kind, replacement)))"
                ).alias(edits_col)
            )
        )
    # Only send texts that have edits to the Python workers.
    rewritten = make_batch_udf(spark, _apply_edits, _REWRITTEN_TEXT_DDL)(
        F.when(F.col(edits_col).isNotNull(), text), edits_col
    )
    return (
        docs.join(edits_by_text, text_key == F.col(key_col), "left")
        .withColumns(
            {
                text_col: F.coalesce(rewritten["text"], text),
                entities_col: rewritten["entities"],
            }
        )
        .drop(key_col, edits_col)
    )


def assign_surrogates(
    values: DataFrame, secret: bytes, materialize: Materializer
) -> DataFrame:
    """Assign each distinct (`kind`, `value`) a `surrogate` that matches no value or other surrogate of its kind.

    Each round generates a candidate for every pending value and rejects those already in use. If candidates
    collide, the smallest value keeps its candidate. Unassigned values retry in the next round. A name's
    surrogate suits every `role` the name appears in, out of five possible roles.
    """
    pending = materialize(
        values.groupBy("kind", "value").agg(F.collect_set("role").alias("roles"))
    )
    reserved = pending.selectExpr("kind", "value AS surrogate")
    assignments = []
    for attempt in count():
        surrogate_udf = make_batch_udf(
            values.sparkSession,
            partial(_generate_surrogates, secret, attempt),
            "STRING",
        )
        accepted = materialize(
            pending.withColumn("surrogate", surrogate_udf("value", "kind", "roles"))
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        assignments.append(accepted)
        if accepted.count() == pending.count():
            return reduce(DataFrame.union, assignments)
        pending = materialize(pending.join(accepted, ["kind", "value"], "left_anti"))
        reserved = reserved.union(accepted.drop("value"))


def _detect_mentions(secret: bytes, rows: ArrowColumns) -> KernelOutput:
    """Detect PII mentions in a slice of texts. Each pattern runs only on texts that match its prefilter."""
    is_candidate = pc.match_substring_regex(
        rows["text"], "|".join(_PREFILTER_PATTERNS.values())
    )
    keys = rows["text_key"].filter(is_candidate)
    texts = rows["text"].filter(is_candidate)
    kind_masks = {
        kind: pc.match_substring_regex(texts, pattern).to_pylist()
        for kind, pattern in _PREFILTER_PATTERNS.items()
    }
    mentions = [
        (key, *mention)
        for i, (key, text) in enumerate(
            zip(keys.to_pylist(), texts.to_pylist(), strict=True)
        )
        for mention in _find_mentions_in_text(
            text, {kind for kind in kind_masks if kind_masks[kind][i]}, secret
        )
    ]
    if mentions:
        yield tuple(map(list, zip(*mentions, strict=True)))


def _find_mentions_in_text(text: str, kinds: set[str], secret: bytes) -> KernelOutput:
    candidates = [
        (*match.span(), kind.name, match[0], kind.value(match[0]), None)
        for kind in IDENTIFIER_TYPES
        if kind.name in kinds
        for match in kind.pattern.finditer(text)
        if kind.accepts(match[0])
    ]
    if PERSON in kinds:
        candidates += [
            (start, end, PERSON, *details)
            for start, end, *details in find_name_mentions(text)
        ]
    covered = np.zeros(len(text), bool)
    for start, end, *details in candidates:
        if not covered[start:end].any():
            covered[start:end] = True
            yield start, end, *details


def _generate_surrogates(
    secret: bytes, attempt: int, values: pa.Array, kinds: pa.Array, role_sets: pa.Array
) -> pa.Array:
    def generate_surrogate(value: str, kind: str, roles: list[str]) -> str:
        if kind == PERSON:
            return generate_name_surrogate(secret, value, roles, attempt)
        return IDENTIFIER_TYPE_BY_NAME[kind].surrogate(secret, value, attempt)

    return _map_rows(generate_surrogate, values, kinds, role_sets)


def _render_replacements(
    mentions: pa.Array, kinds: pa.Array, roles: pa.Array, surrogates: pa.Array
) -> pa.Array:
    def render_replacement(
        mention: str, kind: str, role: str | None, surrogate: str
    ) -> str:
        if kind == PERSON:
            return render_name(mention, role, surrogate)
        return IDENTIFIER_TYPE_BY_NAME[kind].render(mention, surrogate)

    return _map_rows(render_replacement, mentions, kinds, roles, surrogates)


def _map_rows(func: Callable[..., str], *columns: pa.Array) -> pa.Array:
    return pa.array(map(func, *(values.to_pylist() for values in columns)), pa.string())


def _apply_edits(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
    rewritten = []
    for text, edits in zip(texts.to_pylist(), edit_lists.to_pylist(), strict=True):
        parts = []
        entities = []
        read_offset = 0
        write_offset = 0
        for edit in edits or ():
            parts += [text[read_offset : edit["start"]], edit["replacement"]]
            start = write_offset + edit["start"] - read_offset
            read_offset = edit["end"]
            write_offset = start + len(edit["replacement"])
            entities.append((edit["kind"], start, write_offset))
        rewritten.append(
            ("".join([*parts, text[read_offset:]]) if edits else None, entities)
        )
    return pa.array(
        rewritten,
        pa.struct([("text", pa.string()), ("entities", pa.list_(_ENTITY_STRUCT))]),
    )
