"""An inverted index of character trigrams, and the Boolean queries that regular expressions put to it.

A text can match `api_?key` only if it holds api, pik, ike and key, or api, pi_, i_k, _ke and key. Such a query
is derived from the pattern as Cox (2012) describes. It may let through texts that do not match, but never
excludes one that does. The index and the queries use built-in functions only.
"""

import re
import warnings
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

from tillmark.llm.documents import select_keyed_texts

MAX_SPELLINGS = 16
# Nested character classes and \v, which Java's patterns and Python's parser read differently.
INCOMPATIBLE_SYNTAX = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*\[|\\v")


@dataclass(frozen=True)
class Query:
    """All of the terms, or any of them. A term is a trigram or another query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return {
            gram
            for term in self.terms
            for gram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def holds_for(self, present: Column) -> Column:
        """Whether an array of trigrams satisfies the query."""
        tests = (
            array_contains(present, t) if isinstance(t, str) else t.holds_for(present)
            for t in self.terms
        )
        return reduce(and_ if self.needs_all else or_, tests, lit(self.needs_all))


MATCH_ALL = Query(True, ())


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(queries: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[at : at + 3] for at in range(len(text) - 2))
        for text in sorted(known)
    )


def _analyze_item(kind: int, detail) -> set[str] | Query:
    """All lower-case strings that one element of a pattern can match if they are few, or else a query for them."""
    if kind is syntax.LITERAL:
        kind, detail = syntax.RANGE, (detail, detail)
    if kind is syntax.RANGE and detail[1] < 128:
        return {chr(code).lower() for code in range(detail[0], detail[1] + 1)}
    if kind is syntax.IN:
        return _analyze_alternation([_analyze_item(*member) for member in detail])
    if kind is syntax.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in detail[1]])
    if kind is syntax.SUBPATTERN:
        return _analyze_sequence(detail[-1])
    if kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        least, most, body = detail
        if (least, most) == (0, 1):
            return _analyze_alternation([{""}, _analyze_sequence(body)])
        return _as_query(_analyze_sequence(list(body) * min(least, 3)))
    return {""} if kind in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else MATCH_ALL


def _analyze_alternation(options: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(option, set) for option in options)
        and len(set().union(*options)) <= MAX_SPELLINGS
    ):
        return set().union(*options)
    return _any_of(map(_as_query, options))


def _analyze_sequence(items: Iterable[tuple]) -> set[str] | Query:
    finished, run = [], {""}
    for known in (_analyze_item(*item) for item in items):
        if isinstance(known, Query):
            finished, run = [*finished, run, known], {""}
        elif len(run) * len(known) > MAX_SPELLINGS:
            finished, run = [*finished, run], known
        else:
            run = {head + tail for head in run for tail in known}
    return _all_of(map(_as_query, [*finished, run])) if finished else run


def trigram_query(pattern: str) -> Query:
    """What a text must hold to match. `ANY_TEXT` if no trigram is mandatory, or if the syntax is Java's own."""
    if not pattern.isascii() or INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            parsed = syntax.parse(pattern.encode())
    except (re.error, FutureWarning):
        return MATCH_ALL
    return _as_query(_analyze_sequence(parsed))


def build_index(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Postings: a `trigram` and a document's `key` for each different trigram of its lower-cased text.

    A full index can be stored, sorted by trigram, and serves any later pattern. For a single search,
    `only` names the trigrams whose postings will be read.
    """
    lowered = select_keyed_texts(docs).select("key", lower("text").alias("lowered"))
    if only is None:
        # A lookahead consumes nothing, so overlapping trigrams are all found.
        trigrams = array_distinct(
            regexp_extract_all("lowered", lit("(?s)(?=(...))"), 1)
        )
    else:
        held = (when(col("lowered").contains(gram), gram) for gram in sorted(set(only)))
        trigrams = array(*held).cast("array<string>")
    return lowered.select(explode(trigrams).alias("trigram"), "key").filter(
        "trigram IS NOT NULL"
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """`key` and the names of the queries it `satisfies`, for the documents that satisfy any.

    Postings are intersected by grouping them by document, so a trigram that most documents hold is no hot key.
    """
    wanted = sorted(set().union(*(query.trigrams() for query in queries.values())))
    names = [
        when(query.holds_for(col("present")), name) for name, query in queries.items()
    ]
    return (
        index.filter(col("trigram").isin(wanted))
        .groupBy("key")
        .agg(collect_set("trigram").alias("present"))
        .select(
            "key", array_compact(array(*names)).cast("array<string>").alias("satisfies")
        )
        .filter(size("satisfies") > 0)
    )
