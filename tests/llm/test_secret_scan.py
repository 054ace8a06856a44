"""All credentials in this file are fake test data."""

import random
import re
from hashlib import sha256

import regex

from tallymill.llm import queries
from tallymill.llm.secret_scan import DETECTORS, scan_secrets
from tests.llm.support import (
    assert_built_in_only,
    make_documents_df,
    edge_case_texts,
    read_parquet_rows,
    with_conflicting_columns,
    make_documents_df_with_ids,
    write_corpus,
)
from tests.support import make_arrow_table, assert_rows, rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_OPAQUE_TOKEN = "MadeUp0Key" * 4
FRAGMENTS = [
    *(
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        FAKE_OPAQUE_TOKEN,
        "ab12" * 6,
        "ab12" * 5 + "abc",
        "TOKEN = 'made.up'",
        "token=token=abcdefg",
    ),
    *(
        'Api_Key":"' + "0f" * 16,
        "secret: short",
        "user=nobody",
        "pwd=made-up!",
        "db://host.test/x",
        "😀 é",
    ),
    *("\n", "\n \r\n", "filler words that only take up some room", "toKen=abcdef"),
    *(
        "db://nobody:made:up@host.test",
        "db://é😀:mäde😀@host.test",
        "host=db.test",
        "Bearer " + "madeUp00" * 2,
    ),
]


def expected_base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, m in sorted(matches, key=lambda pair: pair[1].start())
    ]


def expected_all_spans(text, max_distance):
    candidates = [
        (
            match.start(),
            detector_index,
            match.end(),
            detector,
            len(re.findall(r"\n[ \t\r]*\n", text[: match.start()])),
        )
        for detector_index, detector in enumerate(DETECTORS)
        for match in regex.finditer(detector.pattern, text, regex.ASCII)
        if re.search(detector.accept, match[0])
    ]
    return [
        (start, end, detector.kind, detector.role, detector.strong)
        for start, _, end, detector, paragraph in sorted(candidates)
        if detector.strong
        or any(
            paragraph == other_paragraph
            and (detector.role == "secret") != (other_detector.role == "secret")
            and (
                0 <= start - other_end <= max_distance
                or 0 <= other_start - end <= max_distance
            )
            for other_start, _, other_end, other_detector, other_paragraph in candidates
        )
    ]


def random_texts():
    rng = random.Random(5)
    return [
        rng.choice(["", " ", "; "]).join(rng.choices(FRAGMENTS, k=rng.randint(1, 14)))
        for _ in range(400)
    ]


def test_report_counts_and_hashes_strong_spans(spark, medium, tmp_path):
    texts = (
        [row["text"] for row in read_parquet_rows(medium, "documents")]
        + random_texts()
        + edge_case_texts()
    )
    texts.append(f"{FAKE_ACCESS_KEY} user=abc " * 20_000)
    data_dir = write_corpus(
        tmp_path,
        documents=make_arrow_table(enumerate(texts), "doc_id bigint, text string"),
    )
    expected = []
    for doc_id, text in enumerate(texts):
        spans = expected_base_spans(text or "")
        counts = (
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append((doc_id, *counts, sha256(",".join(spans).encode()).hexdigest()))
    report = rows(queries.secret_spans(spark, data_dir))
    assert [row[:-1] for row in report] == expected
    assert all(
        set(expected_base_spans(text or "")) <= set(row[-1].split(","))
        for text, row in zip(texts, report)
    )


def test_span_linking_matches_brute_force_without_python_udfs(spark, stored_tables):
    texts = random_texts()
    scanned = scan_secrets(make_documents_df(spark, texts), reach=25)
    assert_rows(
        scanned,
        [(doc_id, expected_all_spans(text, 25)) for doc_id, text in enumerate(texts)],
    )
    assert_built_in_only(scanned, stored_tables)


def test_weak_matches_require_nearby_complementary_match_in_same_paragraph(spark):
    cases = {
        f"{FAKE_ACCESS_KEY}\n{FAKE_OPAQUE_TOKEN}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_OPAQUE_TOKEN}": ["access"],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_OPAQUE_TOKEN}": ["access"],
        "db://host.test user=nobody pwd=made-up": ["endpoint", "user", "passphrase"],
        "db://host.test user=nobody": [],
        f"https://host.test/{FAKE_OPAQUE_TOKEN}": [],
    }
    assert [
        row[1]
        for row in rows(
            scan_secrets(make_documents_df(spark, cases)).select("doc_id", "spans.kind")
        )
    ] == list(cases.values())


def test_detects_credentials_in_urls_connection_strings_and_headers(spark):
    cases = {
        "db://nobody:made:up@h.test/x": ["://nobody:", "made:up"],
        "😀 cache://:made-up@h.test": ["://:", "made-up"],
        "Server=h.test;User Id=nobody;Pwd=made-up": [
            "Server=h.test",
            "User Id=nobody",
            "Pwd=made-up",
        ],
        "'Bearer madeUp00madeUp00' https://h.test": [
            "Bearer madeUp00madeUp00",
            "https://h.test",
        ],
        "Bearer madeUp00madeUp00": [],
        "a basic misunderstanding of https://h.test": [],
        "db://nobody:${PASSWORD}@h.test db://nobody:$PASSWORD@h.test db://nobody:****@h.test": [],
        "https://h.test:8080/@nobody mailto:nobody@h.test": [],
    }
    scanned = dict(rows(scan_secrets(make_documents_df(spark, cases))))
    actual = [
        [text[start:end] for start, end, *_ in scanned[doc_id]]
        for doc_id, text in enumerate(cases)
    ]
    assert actual == list(cases.values())


def test_long_near_match_inputs_are_fully_scanned(spark):
    texts = [
        fragment * 200_000 + f"\n\n{FAKE_ACCESS_KEY}"
        for fragment in (":", "://x:", "x:", "Bearer ")
    ]
    scanned = scan_secrets(make_documents_df(spark, texts)).select(
        "doc_id", "spans.end"
    )
    assert rows(scanned) == [(doc_id, [len(text)]) for doc_id, text in enumerate(texts)]


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    docs = make_documents_df_with_ids(
        spark,
        [
            (None, FAKE_ACCESS_KEY),
            (1, FAKE_ACCESS_KEY),
            (1, FAKE_ACCESS_KEY),
            (1, None),
        ],
    )
    scanned = scan_secrets(
        with_conflicting_columns(docs, "row found spans kind start")
    ).select("doc_id", "spans.end")
    assert rows(scanned) == [(None, [20]), (1, []), (1, [20]), (1, [20])]


def test_empty_input(spark):
    assert rows(scan_secrets(make_documents_df(spark, []))) == []
