import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pointshoal.llm.queries import SCHEMAS
from tests.llm.support import generate_text
from tests.support import sample_data_dir

# Synthetic texts, each covering one edge case.
EDGE_CASE_TEXTS = (
    None,
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "Ünï 😀 cödé\x0bx\x0cy z\r\nİ ΣΑΣ\x00",
    generate_text(0, 30_000),
)
EDGE_CASE_VECTORS = (
    None,
    [0.0] * 64,
    [math.nan] * 64,
    [math.inf] + [1.0] * 63,
    [None] + [1.0] * 63,
    [1.0] * 64,
    [3.0] * 64,
)
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 2**40 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "embeddings": [
        {"vec_id": -1 - i, "embedding": vector}
        for i, vector in enumerate(EDGE_CASE_VECTORS)
    ],
    "labels": [
        {"doc_id": None, "quality": 1},
        {"doc_id": 3},
        {"doc_id": -5, "quality": 0},
    ],
    "pages": [
        {"page_id": 2**40 - i, "html": text}
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ],
}


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    """Directory containing the sample corpus, with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(sample_data_dir("sf0.01") / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection
