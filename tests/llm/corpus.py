"""Shared test data and helpers for the corpus tests. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from shelfprice.llm.jobs import resolve_tokenizer_path
from shelfprice.sources.tables import create_small_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "active band banned before block bucket cell class_id component copies count group hot_key id "
    "ids kept label lang_pred length line lines n_lines offset part plan rank rate score "
    "sequence_id site_key size slot start"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  two spaces,a comma . And 12.5% <|endoftext|> of é, é and ΟΔΟΣ.\r\n\r\n  End ",
    "no break wide\u0085next\x1cfile 字 🙂\x00nul",
    "x" * 5000,
    "again and " * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ru te sa vo ni pe du"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_documents_df(spark, rows):
    """Create a multi-partition documents DataFrame from texts or tuples of the leading columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded_rows = [(*row, *("xx", "site")[len(row) - 2 :]) for row in rows]
    return create_small_table(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    extra_columns = (
        f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    )
    return df.selectExpr("*", *extra_columns)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_token_ids(
    tokenizer: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    """Tokenize each text in full, without optimizations, and append ``end_id``."""
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer))
    reference_tokenizer.encode_special_tokens = True
    encodings = reference_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in nodes}
