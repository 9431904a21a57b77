"""Find passwords, keys and tokens in documents, with built-in functions only.

A rule's pattern runs only on the documents that the trigram index names for it. A rule without
mandatory trigrams runs on every document.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillmark.errors import InputError
from tillmark.llm.documents import doc_key, select_keyed_texts
from tillmark.llm.joins import materialize_lookup
from tillmark.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    search_index,
    trigram_query,
)


class Rule(NamedTuple):
    """A Java pattern that never matches the empty string. A match counts if its `group` has `min_chars` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of keys and tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github_token", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("bearer", r"(?i)(?<!\w)bearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def _find_matches(rule: Rule) -> Column:
    """Per leftmost non-overlapping match: its number, its length, the `gap` before it, and whether it `counts`."""

    def lengths(pieces: Column) -> Column:
        return transform(pieces, lambda piece: length(piece).cast("bigint"))

    def extracted(group: int) -> Column:
        return lengths(regexp_extract_all("text", lit(rule.pattern), group))

    measured = arrays_zip(
        lengths(split("text", rule.pattern)).alias("gap"),
        extracted(0).alias("length"),
        extracted(rule.group).alias("tested"),
    )
    return transform(
        F.filter(measured, lambda match: match["length"].isNotNull()),
        lambda match, number: struct(
            lit(rule.kind).alias("kind"),
            number.alias("number"),
            match["gap"].alias("gap"),
            match["length"].alias("length"),
            (match["tested"] >= rule.min_chars).alias("counts"),
        ),
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """A row per secret: the document's `key`, the rule's `kind`, and `start` and `end` of the whole match.

    Positions count code points from 0, and the end is exclusive. Rules are independent, so their spans may overlap.
    Null and empty texts hold nothing, and repeated rows are reported once. `index` is a stored `build_index(docs)`;
    without it, the postings that the rules ask for are built on the way.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise InputError("give at least one rule, and each a kind of its own")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    if index is None:
        index = build_index(
            docs, {gram for query in queries.values() for gram in query.trigrams()}
        )
    candidates = materialize_lookup(search_index(index, queries), size("satisfies"))

    def verified(rule: Rule) -> Column:
        is_candidate = array_contains("satisfies", rule.kind).eqNullSafe(True) | lit(
            rule.kind not in queries
        )
        return when(
            is_candidate & col("text").rlike(rule.pattern), _find_matches(rule)
        ).otherwise(array())

    matches = (
        select_keyed_texts(docs)
        .join(candidates, "key", "left")
        .select("key", inline(concat(*map(verified, rules))))
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("key", "kind").orderBy("number")
    )
    placed = matches.distinct().withColumn("end", end)
    return placed.filter("counts").selectExpr(
        "key", "kind", "end - length AS start", "end"
    )


def spans_by_document(
    docs: DataFrame, secrets: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """For every row its `doc_id` and its `spans`, possibly none, by start and then in the order of the rules."""
    rank = array_position(lit([rule.kind for rule in rules]), col("kind")).alias("rank")
    spans = sort_array(collect_list(struct("start", rank, "kind", "end")))
    joined = docs.select(doc_key()).join(
        secrets.groupBy("key").agg(spans.alias("spans")), "key", "left"
    )
    return joined.select("key.doc_id", coalesce("spans", array()).alias("spans"))
