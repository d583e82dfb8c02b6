"""Detect and redact credentials using only Spark SQL expressions.

In addition to a few fixed patterns, every long run of a character class is a candidate. A sliding window scans
the candidate, updating its character counts incrementally, and flags it as a secret if the Shannon entropy of any
window reaches the class's threshold. Substrings that match the allow list are excluded, and the rest of the
candidate is still scored.

Rows are scanned independently, so the scan needs no shuffle.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    exists,
    explode,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tickfolio.functions.columns import quoted_columns
from tickfolio.llm.arrays import preceding_max_ends, let, cumulative_scan
from tickfolio.llm.tables import repartition_if_small, sanitize_text


@dataclass(frozen=True)
class Pattern:
    """Flags `group` of each leftmost, non-overlapping match if it meets `min_length`. The group must end the match."""

    kind: str
    regex: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of at least `window` of these ASCII characters if any window reaches `min_bits` per character."""

    kind: str
    alphabet: str
    min_bits: float
    window: int = 20


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", min_length=20),
    Pattern("hex", r"[0-9a-f]{24,}", min_length=24),
)

# A random 20-character window has about 3.4, 3.8 and 4.0 bits of entropy per character in these classes.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.8
    ),
)

ALLOW_LIST = (
    # Plain numbers, and identifiers or paths made of words: camelCase, snake_case, CONSTANT_NAME, docs/v2/index.
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]*+[a-z]?[0-9]*+(?:[+/_-]|$))*+$",
    # UUIDs and subresource-integrity hashes.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:256|384|512)-.*",
    # Placeholders and alphabet sequences.
    r"(?i:example|placeholder|changeme|0123456789)",
    f"(?i:abcdefgh{'?'.join(string.ascii_lowercase[8:])}?)",
)

_WINDOWS_PER_BLOCK = 256
_UTF32_BOM = b"\x00\x00\xfe\xff"


def secret_spans(
    text: Column,
    patterns: Sequence[Pattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return an array of (kind, start, end) spans in code points, end exclusive, sorted by start, then rule order.

    Spans of different kinds may overlap. The allow list applies only to character classes. A pattern's span covers
    just the secret or, with `whole_matches`, the full match, including a prefix such as `token = "`.
    """
    allow_regex = "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"

    def find_pattern_spans(pattern: Pattern) -> Column:
        def is_long_enough(value: Column) -> Column:
            return length(value) >= pattern.min_length

        return _find_match_spans(
            text, pattern.regex, pattern.group, is_long_enough, whole_matches
        )

    def find_entropy_spans(char_class: CharacterClass) -> Column:
        def has_high_entropy(segment: Column) -> Column:
            is_exempt = (length(segment) < char_class.window) | segment.rlike(
                allow_regex
            )
            return when(is_exempt, False).otherwise(
                _reaches_threshold(segment, char_class)
            )

        def is_secret(value: Column) -> Column:
            return exists(split(value, allow_regex), has_high_entropy)

        return _find_match_spans(
            text,
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}",
            0,
            is_secret,
        )

    def add_rank(spans: Column, rank: int) -> Column:
        return transform(
            spans,
            lambda span: struct(span["start"], lit(rank).alias("rank"), span["end"]),
        )

    spans_by_rule = [
        *map(find_pattern_spans, patterns),
        *map(find_entropy_spans, classes),
    ]
    kinds = lit([rule.kind for rule in (*patterns, *classes)])
    sorted_spans = sort_array(
        concat(*(add_rank(spans, rank) for rank, spans in enumerate(spans_by_rule)))
    )
    return transform(
        sorted_spans,
        lambda span: struct(
            kinds[span["rank"]].alias("kind"), span["start"], span["end"]
        ),
    )


def scan_secrets(documents: DataFrame, **options) -> DataFrame:
    """Add a `secrets` column with the spans detected in the full `text`. `options` are passed to `secret_spans`.

    NULL and empty texts have no secrets. Rows are scanned independently, in time linear in the text length. All rows
    and columns are preserved, except that an existing `secrets` column is replaced. Empty input produces empty output.
    """
    df = repartition_if_small(documents.drop("secrets"))
    # Use a generator (explode) to stop Spark from re-evaluating the scan for each reference to its result.
    return df.select(
        *quoted_columns(df),
        explode(array(secret_spans(sanitize_text(), **options))).alias("secrets"),
    )


def redact_secrets(
    documents: DataFrame, mask: str = "[REDACTED]", **options
) -> DataFrame:
    """Replace each contiguous run of secrets in `text` with `mask`, preserving all rows, columns and NULL texts."""

    def redact(text: Column) -> Column:
        return let(
            secret_spans(text, **options),
            lambda spans: when(size(spans) > 0, _mask_spans(text, spans, mask)),
        )

    return repartition_if_small(documents).withColumn(
        "text", coalesce(let(sanitize_text(), redact), "text")
    )


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits per character, of any `window` consecutive characters of `value`.

    With character counts c, a window's entropy is log2(window) - sum(c log2 c) / window, and each slide updates two
    terms. Fixed-point arithmetic prevents rounding errors from accumulating over long strings. `value` must contain
    only characters from `alphabet` and be at least `window` characters long.
    """
    scale = 2**40
    terms = [
        round(scale * count * math.log2(count)) if count else 0
        for count in range(window + 2)
    ]
    term_deltas = array(
        *(
            lit(next_term - term).cast("long")
            for term, next_term in zip(terms, terms[1:])
        )
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        new_counts = transform(
            counts,
            lambda n, i: when(i == incoming, n + 1)
            .when(i == outgoing, n - 1)
            .otherwise(n),
        )
        total_after_add = acc["total"] + term_deltas[counts[incoming]]
        total_after_slide = total_after_add - term_deltas[counts[outgoing] - 1]
        return (
            when(
                outgoing.isNull(),
                make_state(new_counts, total_after_add, total_after_add),
            )
            .when(
                outgoing != incoming,
                make_state(
                    new_counts,
                    total_after_slide,
                    least(acc["lowest"], total_after_slide),
                ),
            )
            .otherwise(acc)
        )

    def build_steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, i: struct(
                code.alias("enters"), get(codes, i - window).alias("leaves")
            ),
        )

    codes = transform(
        split(value, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    initial_state = make_state(
        array_repeat(lit(0), len(alphabet)), lit(0).cast("long"), lit(0).cast("long")
    )
    return math.log2(window) - aggregate(
        let(codes, build_steps), initial_state, slide_window
    )["lowest"] / (scale * window)


def _reaches_threshold(value: Column, char_class: CharacterClass) -> Column:
    """Check whether `peak_entropy` reaches the threshold, short-circuiting at the first block that does."""

    def block_reaches_threshold(block: Column) -> Column:
        has_enough_distinct = size(array_distinct(split(block, ""))) >= math.floor(
            2**char_class.min_bits
        )
        entropy = peak_entropy(block, char_class.alphabet, char_class.window)
        return when(has_enough_distinct, entropy >= char_class.min_bits).otherwise(
            False
        )

    def any_block_reaches_threshold(encoded: Column) -> Column:
        starts = sequence(
            lit(1), length(encoded) - char_class.window + 1, lit(_WINDOWS_PER_BLOCK)
        )
        block_size = _WINDOWS_PER_BLOCK + char_class.window - 1
        return exists(
            starts,
            lambda start: let(
                substring(encoded, start, block_size).cast("string"),
                block_reaches_threshold,
            ),
        )

    # Cast to binary for random access; slicing a string would rescan it from the start for every block.
    return let(value.cast("binary"), any_block_reaches_threshold)


def _find_match_spans(
    text: Column,
    regex: str,
    group: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return (start, end) for matches that satisfy `predicate`. Ends are cumulative sums of gap and match lengths."""

    def evaluate_match(match: Column) -> Column:
        value = regexp_extract(match, regex, group) if group else match
        return struct(
            length(match).alias("whole"),
            length(value).alias("own"),
            predicate(value).alias("accepted"),
        )

    def to_span(match: Column, end: Column) -> Column:
        start = end - match["whole" if whole_matches else "own"]
        return when(match["accepted"], struct(start.alias("start"), end.alias("end")))

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(matches))
        ends = cumulative_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + match["whole"]),
            operator.add,
        )
        any_accepted = array_contains(matches["accepted"], True)
        return when(
            any_accepted, array_compact(zip_with(matches, ends, to_span))
        ).otherwise(array())

    return let(
        transform(regexp_extract_all(text, lit(regex), 0), evaluate_match), build_spans
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace `spans` with `mask`. Uses UTF-32 for random access; each UTF-8 slice would scan from the start."""

    def build_masked_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_UTF32_BOM),
                    substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def get_preceding_text(span: Column, i: Column) -> Column:
            return when(
                (i == 0) | (span["start"] > max_ends[i]),
                slice_text(max_ends[i], span["start"]),
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return array_join(
            array_append(transform(spans, get_preceding_text), tail), mask
        )

    return let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            preceding_max_ends(spans), lambda ends: build_masked_text(utf32_bytes, ends)
        ),
    )
