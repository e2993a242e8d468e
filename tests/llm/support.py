"""Brute-force reference helpers and synthetic text generation for the corpus operator tests."""

import random
from collections.abc import Iterable

import duckdb
import pandas as pd
import pyarrow as pa

from halfstar.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 4}) as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ren tu vos pel dra"
) -> str:
    """Generate ``n_words`` synthetic words from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
