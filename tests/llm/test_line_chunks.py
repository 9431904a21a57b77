"""Test chunk and passage deduplication against an in-memory reference that tracks all chunks and word windows."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import create_documents_df, make_document, make_documents, prose
from tests.support import executed_plan, rows
from tillmark.llm import queries
from tillmark.llm.line_chunks import Chunker, dedup_lines
from tillmark.llm.passages import PassageMatcher

PASSAGE = prose(1, 400)


def reference_deduplicate(
    texts: list[str], chunker: Chunker, passage_words: int | None = None
) -> list[str]:
    seen_chunks = set()
    seen_windows = set()
    results = []
    for text in texts:
        lines, dropped_indices = text.encode().split(b"\n"), set()
        for start, stop in sorted(chunker.spans(lines)):
            if tuple(lines[start:stop]) in seen_chunks:
                dropped_indices.update(range(start, stop))
            seen_chunks.add(tuple(lines[start:stop]))
        if passage_words:
            word_matches = [
                (i, match)
                for i, line in enumerate(lines)
                for match in re.finditer(rb"\s*(\S+)", line)
            ]
            words = [match[1] for _, match in word_matches]
            windows = [
                b" ".join(words[i : i + passage_words])
                for i in range(len(word_matches) - passage_words + 1)
            ]
            duplicate_starts = [
                i for i, window in enumerate(windows) if window in seen_windows
            ]
            for position in sorted(
                {
                    i + offset
                    for i in duplicate_starts
                    for offset in range(passage_words)
                },
                reverse=True,
            ):
                line_index, match = word_matches[position]
                suffix = lines[line_index][match.end() :]
                if match.start():
                    lines[line_index] = lines[line_index][: match.start()] + suffix
                else:
                    lines[line_index] = (
                        lines[line_index][: match.start(1)] + suffix.lstrip()
                    )
                if not lines[line_index].strip():
                    dropped_indices.add(line_index)
            seen_windows.update(windows)
        results.append(
            b"\n".join(
                line for i, line in enumerate(lines) if i not in dropped_indices
            ).decode()
        )
    return results


def make_overlapping_texts() -> list[str]:
    rng = random.Random(2)
    fragments = [prose(n, 10 * (n % 5 + 1)) for n in range(12)] + [
        "",
        " ",
        prose(20, 60, 60),
    ]
    return [
        "\n".join(rng.choices([*fragments, prose(100 + n, 20)], k=5)) for n in range(60)
    ]


def texts_by_id(docs_df) -> list[str]:
    return [row.text for row in docs_df.orderBy("doc_id").collect()]


def test_chunk_boundaries_shift_with_content():
    chunker = Chunker(window=3, border_every=4)
    lines = PASSAGE.encode().split(b"\n")
    for shift in (1, 2, 7):
        shifted = chunker.borders([b"line %d" % n for n in range(shift)] + lines)
        assert [
            boundary - shift for boundary in shifted if boundary - shift >= 3
        ] == list(chunker.borders(lines))


def test_keeps_shifted_passage_only_in_first_document(spark):
    affixes = [(prose(10 + n, 10 * n + 10), prose(20 + n, 30)) for n in range(5)]
    texts = [f"{prefix}\n{PASSAGE}\n{suffix}" for prefix, suffix in affixes]
    first, *others = (
        dedup_lines(create_documents_df(spark, make_documents(texts)[::-1]))
        .orderBy("doc_id")
        .collect()
    )
    assert first.text == texts[0]
    for row, (prefix, suffix) in zip(others, affixes[1:], strict=True):
        assert (
            row.text.startswith(prefix)
            and row.text.endswith(suffix)
            and row.n_chars == len(row.text)
        )
        assert len(set(row.text.split("\n")) & set(PASSAGE.split("\n"))) <= 8


@pytest.mark.parametrize("shuffled", [False, True])
def test_dedup_lines_matches_reference(spark, shuffled, request):
    if shuffled:
        request.getfixturevalue("nothing_is_broadcast")
        request.getfixturevalue("many_partitions")
    texts = make_overlapping_texts()
    assert (
        texts_by_id(dedup_lines(create_documents_df(spark, make_documents(texts))))
        == reference_deduplicate(texts, Chunker())
        != texts
    )


@pytest.mark.parametrize("passages", [None, PassageMatcher()])
def test_scans_documents_once_and_reuses_shuffle(
    spark, sample_dir, nothing_is_broadcast, capsys, passages
):
    deduplicated_df = dedup_lines(
        queries.read_corpus_table(spark, sample_dir),
        drop_emptied=True,
        passages=passages,
    )
    plan = executed_plan(deduplicated_df, capsys)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_fingerprint_collisions_cause_no_false_positives(spark):
    class CollidingChunker(Chunker):
        def fingerprint(self, chunk: bytes) -> int:
            return 0

    texts = make_overlapping_texts()
    assert texts_by_id(
        dedup_lines(
            create_documents_df(spark, make_documents(texts)), CollidingChunker()
        )
    ) == reference_deduplicate(texts, Chunker())


def test_keeps_headings_but_removes_duplicate_paragraphs_and_documents(spark):
    paragraph = prose(3, 51, per_line=51)
    texts = [
        f"Contents\n\n{paragraph}\nfirst",
        "Contents\n\nsecond",
        f"third\n{paragraph}",
        PASSAGE,
        PASSAGE,
        "",
    ]
    docs_df = create_documents_df(spark, make_documents(texts))
    assert texts_by_id(dedup_lines(docs_df)) == [*texts[:2], "third", PASSAGE, "", ""]
    assert sorted(
        row.doc_id for row in dedup_lines(docs_df, drop_emptied=True).collect()
    ) == [0, 1, 2, 3, 5]


def test_edge_case_rows_are_unchanged(odd_docs, no_docs):
    assert rows(dedup_lines(odd_docs, drop_emptied=True)) == rows(odd_docs)
    assert (
        dedup_lines(no_docs).columns == no_docs.columns
        and dedup_lines(no_docs).collect() == []
    )


def test_null_id_sorts_last_and_duplicate_rows_get_same_result(spark):
    docs_df = create_documents_df(
        spark, [make_document(doc_id, PASSAGE) for doc_id in (None, 5, 5, 6, 6)]
    )
    assert rows(dedup_lines(docs_df), "doc_id", "text") == [
        (5, PASSAGE),
        (5, PASSAGE),
        (6, ""),
        (6, ""),
        (None, ""),
    ]


def make_line(seed: int, num_words: int) -> str:
    return prose(seed, num_words, per_line=num_words)


def test_long_passage_has_same_anchor_at_any_offset():
    for seed in range(200):
        passage = make_line(seed, 51)
        texts = [
            passage,
            "",
            f"{make_line(1000 + seed, seed + 1)} {passage} {make_line(2000 + seed, 30)}",
        ]
        anchors = set(zip(*PassageMatcher().anchors(pa.array(texts))))
        [(_, position, fingerprint)] = [anchor for anchor in anchors if anchor[0] == 0]
        assert (2, position + seed + 1, fingerprint) in anchors


def test_removes_inline_passage_only_if_it_meets_min_length(spark):
    long, short = make_line(1, 51), make_line(2, 50)
    rewrapped = long.replace(" ", "\r\n", 3)
    texts = [
        f"a {long} b {short} c",
        f"d  e {long} f\r",
        f"g {short} h",
        f"i {rewrapped} j",
        f"\t{long} k\n\nl",
    ]
    docs_df = create_documents_df(spark, make_documents(texts))
    assert texts_by_id(dedup_lines(docs_df, passages=PassageMatcher())) == [
        texts[0],
        "d  e f\r",
        texts[2],
        "i\r\nj",
        "\tk\n\nl",
    ]
    assert texts_by_id(
        dedup_lines(docs_df, passages=PassageMatcher(), min_share=0.2)
    ) == [texts[0], texts[2]]


def test_keeps_frequent_passage_only_in_first_document(
    spark, nothing_is_broadcast, many_partitions
):
    affixes = [
        (f"{make_line(100 + n, n + 1)} before{n}", f"after{n} {make_line(300 + n, 9)}")
        for n in range(90)
    ]
    texts = [f"{prefix} {make_line(1, 200)} {suffix}" for prefix, suffix in affixes]
    actual = texts_by_id(
        dedup_lines(
            create_documents_df(spark, make_documents(texts)), passages=PassageMatcher()
        )
    )
    assert actual == [texts[0], *map(" ".join, affixes[1:])]


def test_edge_case_rows_are_unchanged_despite_anchor_collisions(odd_docs, no_docs):
    class CollidingMatcher(PassageMatcher):
        def anchors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            *locations, fingerprints = super().anchors(texts)
            return *locations, fingerprints % 3

    assert rows(
        dedup_lines(
            odd_docs, drop_emptied=True, passages=CollidingMatcher(), min_share=0.2
        )
    ) == rows(odd_docs)
    assert dedup_lines(no_docs, passages=PassageMatcher()).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = texts_by_id(queries.read_corpus_table(spark, sample_dir))
    actual = queries.deduplicated_lines(spark, sample_dir).orderBy("doc_id").collect()
    assert [row.text for row in actual] == reference_deduplicate(
        texts, Chunker(), passage_words=51
    )
    assert [row.removed_chars + len(row.text) for row in actual] == list(
        map(len, texts)
    )
    assert [row.changed for row in actual] == [
        row.text != text for row, text in zip(actual, texts)
    ]


def test_collapses_repeating_line_patterns_regardless_of_hashes(spark):
    periods = [1, 2, 3] * 20
    texts = [
        "\n".join([prose(seed, 10 * period)] * 30)
        for seed, period in enumerate(periods)
    ]
    for text, deduplicated, period in zip(
        texts,
        texts_by_id(dedup_lines(create_documents_df(spark, make_documents(texts)))),
        periods,
    ):
        assert (
            set(deduplicated.split("\n")) == set(text.split("\n"))
            and len(deduplicated.split("\n")) <= 3 * period
        )
