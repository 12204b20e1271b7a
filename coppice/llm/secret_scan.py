"""Find and redact credentials, with built-in functions only.

A trigram index names the documents that each rule could match, and only those are verified with
its regular expression. A rule without mandatory trigrams is run on every document.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from coppice.llm import trigrams
from coppice.llm.documents import broadcast_if_small
from coppice.sources.folders import checkpoint
from coppice.sources.frames import repartition_if_small


@dataclass(frozen=True)
class SecretRule:
    """A `secret` that follows a `context`: patterns valid in Java and Python, without captures.

    Matches are leftmost and do not overlap. One whose secret is shorter than `min_length` is
    dropped, but has still used up its text.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1

    @property
    def pattern(self) -> str:
        return (
            f"(?:{self.context})({self.secret})" if self.context else f"({self.secret})"
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of private keys, web tokens, service tokens and passwords in addresses.
RULES = (
    *BASE_RULES,
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "bearer",
        r"[A-Za-z0-9+/_.=~-]{20,}",
        context=r"(?i:authorization):\x20*(?i:bearer)\x20+",
    ),
    SecretRule("url", r"[^\s/:@]{3,}(?=@)", context=r"://[^\s/:@]+:"),
)

_UTF32_MARK = "\ufeff".encode("utf-32-be")


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    whole_matches: Collection[str] = (),
) -> DataFrame:
    """`doc_id` and `spans`, a list of `kind, start, end`, for every row, repeated or without id.

    A span covers the secret without its context, in code points from 0, the end exclusive. Spans
    are ordered by start, and by the order of the rules on ties. Null and empty texts have none.
    Spans of the kinds in `whole_matches` begin where their context does.
    `index` may be a stored `trigrams.build_index` of the same documents.
    """
    found = _with_spans(docs.select("doc_id", "text"), rules, index, whole_matches)
    return found.select("row.doc_id", "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """All rows and columns, with each secret in `text` replaced; overlapping ones become one.

    `n_chars`, if there is such a column, follows a changed text. Other rows stay as they are.
    """
    row, spans = col("row"), col("spans")
    changed = row.withField("text", _redact_spans(row["text"], spans, marker))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = _let(
            changed, lambda r: r.withField("n_chars", F.length(r["text"]).cast(kind))
        )
    redacted = when(F.size(spans) > 0, changed).otherwise(row)
    return _with_spans(docs, rules, None, ()).select(inline(array(redacted)))


def _with_spans(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
    whole: Collection[str],
) -> DataFrame:
    docs = repartition_if_small(docs, "doc_id")
    queries = {rule.kind: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    indexed = {
        kind: query for kind, query in queries.items() if query != trigrams.MATCH_ALL
    }
    doc_id = col("row.doc_id")
    text = col("row.text")
    rows = docs.select(struct("*").alias("row")).withColumn(
        "block", trigrams.posting_block_id(doc_id)
    )
    if indexed:
        if index is None:
            needed = set().union(*map(trigrams.trigrams_of, indexed.values()))
            index = trigrams.build_index(docs, needed)
        candidates = checkpoint(trigrams.search_index(index, indexed))
        rows = rows.join(broadcast_if_small(candidates), "block", "left")

    def is_candidate(rule: SecretRule) -> Column:
        if rule.kind not in indexed:
            return lit(True)
        bitmap = coalesce(col("candidates")[rule.kind], lit(0))
        return bitmap.bitwiseAND(trigrams.posting_bit(doc_id)) != 0

    by_rule = [
        when(
            is_candidate(rule) & text.rlike(rule.pattern),
            _find_match_spans(text, rule, rank, whole),
        )
        for rank, rule in enumerate(rules)
    ]
    ordered = sort_array(flatten(array_compact(array(*by_rule))))
    shown = ("kind", "start", "end")
    spans = transform(
        ordered, lambda span: struct(*[span[name].alias(name) for name in shown])
    )
    return rows.select("row", spans.alias("spans"))


def _find_match_spans(
    text: Column, rule: SecretRule, rank: int, whole: Collection[str]
) -> Column:
    """A match ends where all matches so far, and the gaps before them, add up to."""
    pattern = lit(rule.pattern)
    matches, secrets = (regexp_extract_all(text, pattern, group) for group in (0, 1))
    steps = zip_with(
        split(text, pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def size(match: Column, secret: Column) -> Column:
        covered = match if rule.kind in whole else secret
        return when(F.length(secret) >= rule.min_length, F.length(covered))

    spans = zip_with(
        _prefix_scan(steps, lambda a, b: a + b),
        zip_with(matches, secrets, size),
        lambda end, length: struct(
            (end - length).alias("start"),
            lit(rank).alias("rank"),
            lit(rule.kind).alias("kind"),
            end.alias("end"),
        ),
    )
    return F.filter(spans, lambda span: span["start"].isNotNull())


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Cuts are made in UTF-32, where reaching a code point does not mean reading up to it."""
    covered = concat(array(lit(0)), _prefix_scan(spans["end"], greatest))
    next_starts = concat(spans["start"], array(F.length(text)))

    def gaps(wide: Column) -> Column:
        def gap(start: Column, end: Column) -> Column:
            between = substring(wide, 4 * start + 1, 4 * (end - start))
            return when(
                start <= end, decode(concat(lit(_UTF32_MARK), between), "UTF-32")
            )

        return zip_with(covered, next_starts, gap)

    return array_join(_let(encode(text, "UTF-32"), gaps), marker)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of an array, in as many passes as its length has binary digits."""

    def widen(so_far: Column, reach: Column) -> Column:
        def with_earlier(value: Column, place: Column) -> Column:
            earlier = get(so_far, place - reach)
            return when(place < reach, value).otherwise(combine(value, earlier))

        return when(reach < F.size(so_far), transform(so_far, with_earlier)).otherwise(
            so_far
        )

    reaches = expr(f"array({', '.join(str(2**power) for power in range(31))})")
    return aggregate(reaches, values, widen)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once, however often `body` and the lambdas in it use it."""
    return transform(array(value), body)[0]
