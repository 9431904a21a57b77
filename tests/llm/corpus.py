"""Small synthetic corpora and edge-case documents that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillmark.sources.tables import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zé".split()
VOCABULARY = [
    a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", "n", "rs", "lo")
]
# Column names that the operators use internally, plus some that need quoting.
CLASHING_COLUMNS = (
    "key row cut rest part piece party size salt uses node root bucket score result counts cohort spans satisfies "
    "label kept toxic weight a.b"
).split() + ["with space"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int = 80, per_line: int = 10) -> str:
    sampled_words = random.Random(seed).choices(VOCABULARY, k=words)
    return "\n".join(
        " ".join(sampled_words[start : start + per_line])
        for start in range(0, words, per_line)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(
    texts: Iterable[str | None], first_id: int = 0, **columns: str | None
) -> list[tuple]:
    return [
        make_document(doc_id, text, **columns)
        for doc_id, text in enumerate(texts, first_id)
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Sequence]
) -> DataFrame:
    return create_local_dataframe(spark, documents, SCHEMA).coalesce(2)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(lit(f"my {name}").alias(name) for name in CLASHING_COLUMNS)
    )


LONG_TEXT = prose(900, 120_000)
EDGE_CASE_DOCUMENTS = [
    make_document(900, None),
    make_document(901, ""),
    make_document(902, " \t\r\n\x0b\x0c\n"),
    make_document(903, "alone"),
    make_document(904, LONG_TEXT),
    make_document(905, "x" * 300_000),
    make_document(906, prose(906), lang=None, source=None),
    make_document(907, prose(907)),
    make_document(907, prose(907)),
    make_document(908, prose(908)),
    make_document(908, prose(909)),
    make_document(None, prose(910)),
    make_document(None, None, None, None),
    make_document(-911, "İstanbul STRASSE 😀 😀 a\x00b c\r\n" + prose(911)),
]
