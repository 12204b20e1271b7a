"""A trigram inverted index over texts, and the Boolean queries that regular expressions ask of it.

A query names trigrams that every match must contain, so the documents that satisfy it are a
superset of those that match. Both sides are in lower case. The index is built-in functions only.
"""

import operator
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    when,
)

# Beyond these, a pattern's possible strings are no longer spelled out, which only widens a query.
MAX_EXACT_STRINGS = 32
MAX_CLASS_SIZE = 8

_REPEAT_OPCODES = (
    regex_syntax.MAX_REPEAT,
    regex_syntax.MIN_REPEAT,
    regex_syntax.POSSESSIVE_REPEAT,
)


@dataclass(frozen=True)
class AllOf:
    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """What a text must contain to match; `EVERY_DOCUMENT` if no trigram is mandatory."""
    return _analyse(regex_syntax.parse(pattern))[1]


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.terms))
    )


def posting_block_id(doc_id: Column) -> Column:
    """Postings come in blocks of 64 consecutive ids. A null id shares the place of id 0."""
    return shiftright(coalesce(doc_id, lit(0)).cast("long"), 6)


def posting_bit(doc_id: Column) -> Column:
    """A document's bit in the bitmap of its block."""
    place = coalesce(doc_id, lit(0)).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), place)


def build_index(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Postings `trigram, block, docs`: the bitmap of a block's documents that hold three bytes.

    Store the whole index to try new patterns on it, or build it `only` for some trigrams.
    """
    data = docs.select("doc_id", lower("text").cast("binary").alias("data"))
    places = when(length("data") >= 3, sequence(lit(1), length("data") - 2))
    found = data.withColumn("place", explode(places)).select(
        "doc_id", substring("data", col("place"), 3).alias("trigram")
    )
    if only is not None:
        found = found.filter(col("trigram").cast("string").isin(sorted(only)))
    return found.groupBy("trigram", posting_block_id(col("doc_id")).alias("block")).agg(
        bit_or(posting_bit(col("doc_id"))).alias("docs")
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """`block` and the struct `candidates`, with a bitmap per query, for blocks that have any."""
    wanted = sorted(set().union(*map(trigrams_of, queries.values())))
    trigram = col("trigram").cast("string")
    postings = map_from_entries(collect_list(struct(trigram, "docs")))
    blocks = (
        index.filter(trigram.isin(wanted))
        .groupBy("block")
        .agg(postings.alias("postings"))
    )
    bitmaps = {
        name: _evaluate_query(query, col("postings")) for name, query in queries.items()
    }
    candidates = struct(*[bitmap.alias(name) for name, bitmap in bitmaps.items()])
    has_any = reduce(lambda a, b: a.bitwiseOR(b), bitmaps.values(), lit(0)) != 0
    return blocks.filter(has_any).select("block", candidates.alias("candidates"))


def _evaluate_query(query: Query, postings: Column) -> Column:
    if isinstance(query, str):
        return coalesce(postings[query], lit(0))
    terms = [_evaluate_query(term, postings) for term in query.terms]
    if isinstance(query, AllOf):
        return reduce(lambda a, b: a.bitwiseAND(b), terms)
    return reduce(lambda a, b: a.bitwiseOR(b), terms)


def _analyse(nodes: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """All strings that a run of pattern nodes can match, if they are few, and its query."""
    spellings, needs = {""}, []
    for node in nodes:
        options, query = _analyse_node(*node)
        if options and len(spellings) * len(options) <= MAX_EXACT_STRINGS:
            spellings = {start + option for start in spellings for option in options}
        else:
            needs += [_strings_to_query(spellings), query]
            spellings = options or {""}
    return None if needs else spellings, _all_of([*needs, _strings_to_query(spellings)])


def _analyse_node(kind: object, detail: object) -> tuple[set[str] | None, Query]:
    if kind is regex_syntax.LITERAL:
        return _expand_char_class([(kind, detail)]), MATCH_ALL
    if kind is regex_syntax.IN:
        return _expand_char_class(detail), MATCH_ALL
    if kind is regex_syntax.SUBPATTERN:
        return _analyse(detail[-1])
    if kind is regex_syntax.BRANCH:
        options, queries = zip(*map(_analyse, detail[-1]))
        return reduce(operator.or_, options) if all(options) else None, _any_of(queries)
    if kind in _REPEAT_OPCODES:
        fewest, most, body = detail
        if (fewest, most) == (0, 1):
            options = _analyse(body)[0]
            return options and options | {""}, MATCH_ALL
        return None, _analyse(list(body) * min(fewest, 3))[1]
    return None, MATCH_ALL


def _expand_char_class(members: Iterable[tuple]) -> set[str] | None:
    """The characters of a small class of ASCII characters."""
    codes = set()
    for kind, detail in members:
        if kind is regex_syntax.LITERAL and detail < 128:
            codes.add(detail)
        elif kind is regex_syntax.RANGE and detail[1] < 128:
            codes.update(range(detail[0], detail[1] + 1))
        else:
            return None
    return (
        {chr(code).lower() for code in codes} if len(codes) <= MAX_CLASS_SIZE else None
    )


def _strings_to_query(spellings: Collection[str]) -> Query:
    """A spelling that contains another one adds nothing to the choice."""
    shortest = [s for s in spellings if not any(t in s and t != s for t in spellings)]
    return _any_of(
        [_all_of([s[i : i + 3] for i in range(len(s) - 2)]) for s in shortest]
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset().union(
        *[q.terms if isinstance(q, AllOf) else {q} for q in queries]
    )
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else AnyOf(terms)
