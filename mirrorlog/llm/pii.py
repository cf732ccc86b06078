"""Replace PII with surrogates that are consistent across the corpus.

An entity's first candidate surrogate is derived from the key alone, so tasks generate it locally. The corpus-wide
checks only supply overrides: for entities whose candidates collide, and for names whose gender is only known from
other documents. Their tables hold keyed digests and shapes, never PII.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    struct,
)

from mirrorlog.llm.arrays import arrow_type, map_rows, make_text_udf, text_slices
from mirrorlog.llm.corpus import (
    DOCUMENT,
    broadcast_if_small,
    document_key,
    unique_column_name,
    text_or_empty,
    expand_struct,
    with_lookup,
)
from mirrorlog.llm.person_names import ANY_GENDER, Mention
from mirrorlog.llm.pii_detection import Detector
from mirrorlog.llm.surrogates import (
    SurrogateGenerator,
    canonicalise,
    match_mention_format,
)
from mirrorlog.operators.frames import union_all
from mirrorlog.operators.scratch import ScratchStore
from mirrorlog.operators.skew import HotKeys, salted_join

_ENTITIES_TYPE = "array<struct<entity: binary, kind: string, shape: string>>"
_SPAN_TYPE = (
    "struct<kind: string, start: int, end: int, source_start: int, source_end: int>"
)
_REWRITE_RESULT_TYPE = f"struct<text: string, replaced: array<{_SPAN_TYPE}>>"
_OVERRIDE_COLUMNS = ("entity", "shape", "attempt")
# Candidates to generate per retry round for an entity whose first candidate collides.
_CANDIDATES_PER_ROUND = 8


def replace_personal_data(
    docs: DataFrame, key: bytes, detector: Detector | None = None
) -> DataFrame:
    """Replace PII in `text` with surrogates, and add `replaced` with each one's `kind` and its new and original spans.

    All mentions of an entity get the same surrogate across documents, preserving each mention's case and punctuation.
    Surrogates are unique per entity and never equal a real entity in the corpus. A surrogate only exceeds its format's
    length when that format has no unused values left. The gender of a given name outside the lexicon is chosen by
    majority vote across documents, based on its titles. The result depends on `key` and the set of texts, not on ids,
    row order or duplicate rows. Texts without PII are returned unchanged, including nulls.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    generator = SurrogateGenerator(key, detector or Detector.with_names())
    scratch = ScratchStore(docs.sparkSession)
    mentions = scratch.save(
        docs.select(
            document_key().alias(DOCUMENT), inline(_extract_entities(generator))
        )
    )
    entities = scratch.save(_resolve_majority_shapes(mentions))
    resolved = entities.join(
        resolve_collisions(entities, generator, scratch), "entity", "left"
    ).fillna({"attempt": 0})
    overrides = scratch.save(
        resolved.filter("attempt > 0 OR disputed").select(*_OVERRIDE_COLUMNS)
    )
    affected = salted_join(
        mentions.drop("shape"),
        overrides,
        ["entity"],
        HotKeys.find(mentions, ["entity"]),
    )
    doc_overrides = affected.groupBy(DOCUMENT).agg(
        collect_set(struct(*_OVERRIDE_COLUMNS)).alias("attempts")
    )
    lookup = broadcast_if_small(scratch.save(doc_overrides))

    temp_col = unique_column_name(docs, "attempts")
    with_overrides = with_lookup(
        docs, document_key(), lookup, DOCUMENT, lambda row: {temp_col: row["attempts"]}
    )
    rewritten = expand_struct(
        with_overrides,
        struct(_rewrite_text_column(col(temp_col), generator).alias(temp_col)),
    )
    return rewritten.withColumns(
        {
            "text": coalesce(col(temp_col)["text"], "text"),
            "replaced": coalesce(col(temp_col)["replaced"], array()),
        }
    ).drop(temp_col)


def resolve_collisions(
    entities: DataFrame, generator: SurrogateGenerator, scratch: ScratchStore
) -> DataFrame:
    """Return (`entity`, `attempt`) for each entity that cannot use its first candidate surrogate.

    A candidate is rejected if it equals a real entity or is already assigned. When entities share a candidate, the
    one with the smallest digest wins. The others retry until every entity has a unique surrogate.
    """
    reserved = [entities.selectExpr("entity AS surrogate")]
    assignments = []
    pending, attempts = entities, range(1)
    while True:
        available = _generate_candidates(pending, generator, attempts).join(
            union_all(reserved), "surrogate", "left_anti"
        )
        winners = available.groupBy("surrogate").agg(
            F.min(struct("entity", "attempt")).alias("winner")
        )
        chosen = winners.groupBy("winner.entity").agg(
            F.min(struct("winner.attempt", "surrogate")).alias("choice")
        )
        resolved = scratch.save(chosen.select("entity", "choice.*"))
        assignments = scratch.extended(
            assignments, resolved.filter("attempt > 0").select("entity", "attempt")
        )
        if resolved.count() == pending.count():
            return union_all(assignments)
        reserved = scratch.extended(reserved, resolved.select("surrogate"))
        pending = scratch.save(pending.join(resolved, "entity", "left_anti"))
        attempts = range(attempts.stop, attempts.stop + _CANDIDATES_PER_ROUND)


def _resolve_majority_shapes(mentions: DataFrame) -> DataFrame:
    """Return each `entity` with its `kind`, its majority `shape` and a `disputed` flag for conflicting votes.

    Votes are counted over distinct texts, and shapes that specify a gender take precedence.
    """
    votes = mentions.groupBy("entity", "kind", "shape").agg(
        count_distinct(f"{DOCUMENT}.text_hash").alias("texts")
    )
    has_gender = ~col("shape").contains(f" {ANY_GENDER} ")
    winner = F.max(struct(has_gender, "texts", "shape", "kind")).alias("winner")
    aggregated = votes.groupBy("entity").agg(winner, (count("*") > 1).alias("disputed"))
    return aggregated.select("entity", "winner.kind", "winner.shape", "disputed")


def _generate_candidates(
    entities: DataFrame, generator: SurrogateGenerator, attempts: range
) -> DataFrame:
    def iter_candidates(rows: Iterable[tuple]) -> Iterator[tuple]:
        for entity, kind, shape in rows:
            for attempt in attempts:
                yield entity, attempt, generator.digest(
                    kind, generator.candidate(kind, entity, shape, attempt)
                )

    return map_rows(
        entities.select("entity", "kind", "shape"),
        iter_candidates,
        "entity binary, attempt int, surrogate binary",
    )


def _extract_entities(generator: SurrogateGenerator) -> Column:
    """Return an array column of the distinct entities mentioned in each text."""
    result_type = arrow_type(_ENTITIES_TYPE)

    def extract_batch(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for idx, text, mentions in generator.detector.mentions(texts):
            values = {
                (kind, canonicalise(kind, text[start:end]), gender)
                for start, end, kind, gender in mentions
            }
            results[idx] = [
                (
                    generator.digest(kind, value),
                    kind,
                    generator.shape(kind, value, gender),
                )
                for kind, value, gender in sorted(values)
            ]
        return pa.array(results, result_type)

    return make_text_udf(extract_batch, _ENTITIES_TYPE)(col("text"))


def _rewrite_text_column(
    overrides_col: Column, generator: SurrogateGenerator
) -> Column:
    """Return a struct of the rewritten text and its replacement spans, both null if there is nothing to replace."""
    result_type = arrow_type(_REWRITE_RESULT_TYPE)

    def rewrite_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, batch_overrides in batches:
            for row_slice in text_slices(texts):
                results = [(None, None)] * len(texts[row_slice])
                for idx, text, mentions in generator.detector.mentions(
                    texts[row_slice]
                ):
                    rows = batch_overrides[row_slice.start + idx].as_py() or ()
                    overrides = {
                        row["entity"]: (row["shape"], row["attempt"]) for row in rows
                    }
                    results[idx] = _rewrite_text(text, mentions, overrides, generator)
                yield pa.array(results, result_type)

    return arrow_udf(rewrite_batches, _REWRITE_RESULT_TYPE)(
        text_or_empty(), overrides_col
    )


def _rewrite_text(
    text: str,
    mentions: list[Mention],
    overrides: dict[bytes, tuple[str, int]],
    generator: SurrogateGenerator,
) -> tuple[str, list]:
    def build_replacement(kind: str, mention: str, gender: str) -> str:
        value = canonicalise(kind, mention)
        entity = generator.digest(kind, value)
        shape, attempt = overrides.get(entity) or (
            generator.shape(kind, value, gender),
            0,
        )
        return match_mention_format(
            kind, generator.candidate(kind, entity, shape, attempt), mention
        )

    distinct_mentions = {
        (kind, text[start:end], gender) for start, end, kind, gender in mentions
    }
    replacements = {
        mention: build_replacement(*mention) for mention in distinct_mentions
    }
    parts, spans, cursor, offset = [], [], 0, 0
    for start, end, kind, gender in mentions:
        replacement = replacements[kind, text[start:end], gender]
        parts += [text[cursor:start], replacement]
        spans.append(
            (kind, start + offset, start + offset + len(replacement), start, end)
        )
        cursor = end
        offset = offset + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
