"""Brute-force Python reference implementations of the corpus operators, and edge-case test data."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "É 😀 a\x00b",
    "\ufeffÜnï  code\x85here\n",
    "1 2 3 !",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row spans item_ids found block candidates of node weight tokens shard slot position
    n_words n_hit contaminated score held_out piece length group count word kept place draw event
    number arguments message faults""".split()


def create_documents_df(spark, texts, lang="en"):
    rows = [
        (i, text, lang, "web", text and len(text) or 0) for i, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def with_edge_case_rows(docs):
    """Add a duplicate and a null-ID copy of each document, plus conflicting column names."""
    null_id_docs = docs.withColumn("doc_id", lit(None).cast("long"))
    return with_conflicting_columns(docs.union(docs).union(null_id_docs)).coalesce(2)


def generate_words(
    seed, count, syllables="ka lo mi ne su ta vo ri be du fa ge".split()
):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def secret_spans(text, whole_matches=False):
    assignment_regex = "(password|passwd|secret|token|api_?key)"
    assignment_regex += r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_benchmark_overlaps(texts, items):
    """Yield each text's word count, matched word count and sorted matching benchmark item IDs."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = defaultdict(set)
    for item_id, item in items:
        item = tokenize(item)
        for start in range(max(len(item) - 12, 1) if item else 0):
            ngram_index[item[start : start + 13]].add(item_id)
    lengths = set(map(len, ngram_index))
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def compute_word_model_scores(texts, held_out):
    """Yield (token count, known token count, training token count, log10 probability) per text."""
    docs = [[*split_words(lower(text)), None] for text in texts]
    counts = Counter(
        token for doc, is_test in zip(docs, held_out) if not is_test for token in doc
    )
    n_train = counts.total()
    smoothed_total = n_train + 0.1 * (len(counts) + 1)
    for doc in docs:
        score = sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in doc)
        yield len(doc), sum(token in counts for token in doc), n_train, score


def find_near_duplicate_groups(texts, shingle_size, threshold):
    """Return (ID, shingle count, component ID, degree) per text, using its index as the ID."""
    sets, inverted_index = [], defaultdict(list)
    for doc_id, words in enumerate(split_words(lower(text)) for text in texts):
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        sets.append({tuple(words[start : start + shingle_size]) for start in starts})
        for shingle in sets[-1]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if denominator * overlap >= numerator * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    roots = list(range(len(texts)))
    degrees = Counter(node for edge in edges for node in edge)
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return [(i, len(sets[i]), roots[i], degrees[i]) for i in range(len(texts))]


def text_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    repeated = {start + offset for start in starts for offset in range(8)}
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
