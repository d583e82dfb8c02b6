"""Tests for secret scanning against a Python reference implementation. All credentials here are fake."""

import hashlib
import math
import random
import re
import string
import time
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents, sorted_rows, generate_text, read_arrow_table
from tests.support import table
from tickfolio.llm import jobs
from tickfolio.llm.secrets import (
    CHARACTER_CLASSES,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
BASE_SECRET_CLASSES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def random_string(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def max_window_entropy(value, window):
    window_counts = (
        Counter(value[start : start + window]).values()
        for start in range(len(value) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    )


def reference_spans(text, char_classes=(), whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, regex, group, min_length in BASE_SECRET_CLASSES
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    for char_class in char_classes:
        matches = re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text or ""
        )
        spans += [
            (char_class.kind, *match.span())
            for match in matches
            if max_window_entropy(match[0], char_class.window) >= char_class.min_bits
        ]
    return sorted(spans, key=lambda span: span[1])


def jumble(seed):
    fixed_fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
    ]
    fixed_fragments += ["é😀", "﻿", "short", "AKIA", "a" * 23]
    random_fragments = [
        random_string(seed, char_class.alphabet, 14 + seed % 20)
        for char_class in CHARACTER_CLASSES
    ]
    return random_string(
        seed,
        [
            *fixed_fragments,
            *random_fragments,
            random_string(seed, "0123456789abcdef", 24),
        ],
        30,
    )


def test_secrets_job_matches_reference_without_python_udfs_or_broadcasts(
    spark, larger_sample
):
    result_df = jobs.document_secrets(spark, larger_sample.folder)
    assert not re.search(
        "Python|Arrow|Pandas|Broadcast",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    for row in read_arrow_table(larger_sample, "documents").to_pylist():
        spans, actual = (
            reference_spans(row["text"], whole_matches=True),
            results_by_id[row["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = Counter(kind for kind, *_ in spans)
        assert actual[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert (
            actual.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(actual.spans.split(",")) and bool(
            actual.spans
        ) == bool(spans)


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark, tmp_path):
    docs_df = documents(spark, [(1, f'😀 Token = "{"a" * 24}" passwd=short')])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    serialized_spans = "assign:2:35,hex:11:35"
    expected = (
        1,
        1,
        0,
        1,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )
    assert jobs.document_secrets(spark, str(tmp_path)).collect() == [expected]
    assert redact_secrets(docs_df, "#").first().text == '😀 Token = "#" passwd=short'


def test_spans_and_redaction_match_reference(either_spark):
    long_text = "é ".join(
        f"{generate_text(n, 20)} token={random_string(n, string.hexdigits, 30)}"
        for n in range(1500)
    )
    texts = [
        None,
        "",
        "token:token:abcdefg",
        "secret = 'AKIA" + "Q" * 16,
        long_text,
        *map(jumble, range(300)),
    ]
    rows = [*enumerate(texts), (None, texts[3]), (3, texts[3])]
    docs_df = documents(either_spark, rows, "secrets", "start")
    scanned_df = scan_secrets(docs_df, allow_list=())
    assert scanned_df.columns == ["doc_id", "text", "start", "secrets"]
    actual = [
        (row.doc_id, list(map(tuple, row.secrets))) for row in scanned_df.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (i, reference_spans(text, CHARACTER_CLASSES)) for i, text in rows
    )

    def reference_redact(text):
        secret_positions = {
            position
            for _, start, end in reference_spans(text, CHARACTER_CLASSES)
            for position in range(start, end)
        }
        return text and "".join(
            c if i not in secret_positions else "" if i - 1 in secret_positions else "#"
            for i, c in enumerate(text)
        )

    redacted_rows = redact_secrets(docs_df, "#", allow_list=()).collect()
    assert sorted_rows(redacted_rows) == sorted_rows(
        (i, reference_redact(text), "extra", "extra") for i, text in rows
    )


def test_peak_entropy_matches_brute_force_reference(spark):
    values = [
        random_string(n, "abcdefgh"[: 1 + n % 8], 8 + n) + "a" * (n % 5)
        for n in range(60)
    ]
    values_df = table(spark, "value string", [(value,) for value in values])
    actual = dict(
        values_df.select("value", peak_entropy(col("value"), "abcdefgh", 8)).collect()
    )
    assert actual == pytest.approx(
        {value: max_window_entropy(value, 8) for value in values}, abs=1e-9
    )


def test_detects_random_tokens_and_ignores_allowlisted_strings(spark):
    tokens = [
        random_string(n, char_class.alphabet, 40)
        for char_class in CHARACTER_CLASSES
        for n in range(50)
    ]
    tokens.append(
        "A" * 200
        + random_string(7, string.ascii_letters + string.digits, 24)
        + "A" * 200
    )
    non_secrets = [
        "QuickBrownFoxJumpsOverLazyDog",
        "docs/v2/quickly_judging-waxy_fumble",
        "MAXIMUM_BLOCK_WEIGHT_FACTOR_V2",
        "3f2b8c1e-9a47-4d06-b5e3-7c90a1d8f264",
        "sha384-" + random_string(1, "GHIJKLMNOPqrstuvwxyz0189", 64),
        "zX9qW8vK7mEXAMPLEr5tY4uJ3",
        string.ascii_letters,
    ]
    flagged_df = scan_secrets(
        documents(spark, list(enumerate(tokens + non_secrets)))
    ).where("size(secrets) > 0")
    assert {row.text for row in flagged_df.collect()} == set(tokens)


def test_allowlisted_word_does_not_exempt_adjacent_secret(spark):
    key = random_string(3, string.ascii_letters + string.digits, 40)
    texts = [f"https://h.org/example/{key}", f"{key}_placeholder", f"0123456789{key}"]
    assert not any(
        key[:20] in row.text
        for row in redact_secrets(documents(spark, list(enumerate(texts)))).collect()
    )


def test_detects_high_entropy_substring_at_any_offset(spark):
    texts = [
        "Z" * offset + "q7W+e2R/t9Y_u4I-o1Pk" + "Z" * 300 for offset in range(230, 280)
    ]
    assert scan_secrets(documents(spark, list(enumerate(texts)))).where(
        "size(secrets) = 1"
    ).count() == len(texts)


def test_entropy_scan_exits_early_on_embedded_image(spark):
    def time_scan(length):
        base64_image = random_string(
            0, string.ascii_letters + string.digits + "+/", length
        )
        scanned_df = scan_secrets(documents(spark, [(1, base64_image)]))
        start = time.perf_counter()
        assert ("entropy_base64", 0, length) in scanned_df.select("secrets").collect()[
            0
        ].secrets
        return time.perf_counter() - start

    overhead = time_scan(100)
    assert time_scan(1_000_000) < 3 * overhead + 2


def test_empty_input_produces_empty_output(spark):
    assert (
        scan_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )
