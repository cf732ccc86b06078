"""Find credentials in documents through a trigram index. Texts meet only built-in functions.

A posting list is stored as bitmaps, one for each block of 64 consecutive ids. So a frequent trigram is spread over
as many rows as there are blocks, and one bitwise operation intersects the lists for 64 documents.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    contains,
    exists,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from mirrorlog.llm.corpus import (
    broadcast_if_small,
    let,
    text_or_empty,
    expand_struct,
    with_lookup,
)
from mirrorlog.llm.trigram_query import MATCH_ALL, Query, build_trigram_query
from mirrorlog.operators.scratch import ScratchStore

_BLOCK_BITS = 6


@dataclass(frozen=True)
class SecretRule:
    """A secret is the `group` of a leftmost, non-overlapping match of a Java `pattern`, if it has `least_chars`.

    The group must reach to the end of the match, and the pattern must not match the empty string. The span is
    that of the secret alone, or with `whole_match` that of the match, so with the name that it is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    least_chars: int = 1
    whole_match: bool = False


# Assigned passwords and tokens, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_chars=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Credentials that announce themselves by a published prefix or frame.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}KEY-----"),
    SecretRule(
        "web_token",
        r"(?<![\w-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"(?i)\bbearer ([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    SecretRule("repository_token", r"\bgh[pos]_[A-Za-z0-9]{36,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,256}:([^\s/@]{3,256})(?=@)", group=1),
)
DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


def build_trigram_index(
    docs: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Rows (`trigram`, `block`, `members`) for the lower-cased texts: of every trigram, or `only` of some.

    Store the full index to serve rules that are not known yet. Documents that share an id share a bit, and a null
    id counts as 0, which may add candidates but never loses one.
    """

    def trigrams(text: Column) -> Column:
        if only is None:
            return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))
        return F.filter(
            lit(sorted(only)).cast("array<string>"),
            lambda trigram: contains(text, trigram),
        )

    found = explode(let(lower(text_or_empty()), trigrams))
    postings = docs.select(
        found.alias("trigram"),
        _block_id().alias("block"),
        _member_bitmask().alias("member"),
    )
    return postings.groupBy("trigram", "block").agg(bit_or("member").alias("members"))


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Per `block` that has any, `candidates`: for each query, the bitmap of the documents that satisfy it."""

    def postings(trigram: str) -> Column:
        return coalesce(try_element_at("postings", lit(trigram)), lit(0))

    blocks = (
        index.filter(col("trigram").isin(_get_query_trigrams(queries)))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "members"))).alias(
                "postings"
            )
        )
    )
    bitmaps = [
        query.evaluate(
            postings, lambda a, b: a.bitwiseAND(b), lambda a, b: a.bitwiseOR(b)
        )
        for query in queries
    ]
    evaluated = blocks.select(
        "block", array(*bitmaps).cast("array<long>").alias("candidates")
    )
    return evaluated.filter(exists("candidates", lambda bitmap: bitmap != 0))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add `secrets`: structs (`kind`, `start`, `end`) in code points, end exclusive, by start and then by rule.

    A rule's pattern runs only on the candidates that the index gives, or on all texts if it has no mandatory trigram.
    `index` is a stored `trigram_index` of these documents; by default one is built for the trigrams of the rules.
    Every row is verified on its own text, whatever its id. Null and empty texts have no secrets.
    """
    if not rules:
        raise ValueError("there is no rule to scan for")
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if index is None:
        index = build_trigram_index(docs, _get_query_trigrams(queries.values()))
    blocks = broadcast_if_small(
        ScratchStore(docs.sparkSession).save(
            find_candidate_blocks(index, list(queries.values()))
        )
    )
    marked = with_lookup(
        docs,
        _block_id(),
        blocks,
        "block",
        lambda block: {"secrets": block["candidates"]},
    )

    def verified(place: int, rule: SecretRule) -> Column:
        if rule not in queries:
            return _find_rule_spans(rule, place)
        is_candidate = (
            col("secrets")[list(queries).index(rule)].bitwiseAND(_member_bitmask()) != 0
        )
        return when(is_candidate, _find_rule_spans(rule, place))

    def shown(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    spans = flatten(
        array_compact(
            array(*(verified(place, rule) for place, rule in enumerate(rules)))
        )
    )
    return expand_struct(
        marked, struct(transform(sort_array(spans), shown).alias("secrets"))
    )


def _get_query_trigrams(queries: Collection[Query]) -> list[str]:
    return sorted({trigram for query in queries for trigram in query.trigrams()})


def _block_id() -> Column:
    return expr(f"shiftright(coalesce(bigint(doc_id), 0), {_BLOCK_BITS})")


def _member_bitmask() -> Column:
    return expr(
        f"shiftleft(1L, int(coalesce(bigint(doc_id), 0) & {2**_BLOCK_BITS - 1}))"
    )


def _find_rule_spans(rule: SecretRule, place: int) -> Column:
    """The spans of one rule, or null. No function gives the places of all matches, so lengths are added up."""
    text = text_or_empty()
    pattern = lit(rule.pattern)

    def located(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        advances = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = _prefix_sums(advances, size(matches))
        widths = zip_with(
            matches, regexp_extract_all(text, pattern, rule.group), width_if_kept
        )
        return F.filter(
            zip_with(ends, widths, span), lambda found: found["start"].isNotNull()
        )

    def width_if_kept(match: Column, secret: Column) -> Column:
        return when(
            length(secret) >= rule.least_chars,
            length(match if rule.whole_match else secret),
        )

    def span(end: Column, width: Column) -> Column:
        fields = {
            "start": end - width,
            "rule": lit(place),
            "end": end,
            "kind": lit(rule.kind),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return let(
        regexp_extract_all(text, pattern, 0),
        lambda matches: when(size(matches) > 0, located(matches)),
    )


def _prefix_sums(values: Column, count: Column) -> Column:
    """Prefix sums by doubling strides. Appending one sum at a time would take quadratic time in a text of secrets."""

    def widened(sums: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            sums, lambda own, place: own + coalesce(get(sums, place - stride), lit(0))
        )

    return aggregate(sequence(lit(0), log2(count).cast("int")), values, widened)
