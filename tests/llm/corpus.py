"""Synthetic documents and pure-Python reference implementations for testing the corpus operators."""

import os
import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_dicts, table
from vacantia.llm.queries import SCHEMAS

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "One",
    "Two WORDS",
    "É\N{NO-BREAK SPACE}é İ ß 😀 \x00 \x1c 漢字。",
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate one line of random sentences. Different seeds rarely produce the same words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, n_words, 8)
    )


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return table(
        spark,
        "doc_id bigint, text string",
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one with a dot in its name, all set to the literal "mine"."""
    return df.select("*", *(F.lit("mine").alias(name) for name in (*names, "odd.name")))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in collect_dicts(df))


def run_corpus_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                os.path.join(data_dir, f"{name}.parquet")
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bare_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def runs(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def simhash(text: str | None) -> int:
    words = spaced_words(ascii_lower(text))
    shingles = runs(words, min(3, len(words))) if words else []
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def brute_force_components(nodes, has_edge) -> dict:
    """Map each node to its connected component using pairwise comparison."""
    component_by_node, unvisited = {}, set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            component += neighbours
        component_by_node |= dict.fromkeys(component, frozenset(component))
    return component_by_node
