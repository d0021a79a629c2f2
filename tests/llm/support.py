"""Small test corpora and helpers. All texts are synthetic."""

import zlib

import duckdb
import pyarrow as pa

LONG_TEXT = " ".join(
    f"w{index * index % 9_973} and {index % 251}" for index in range(60_000)
)
EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One  TWO\tthree\n",
        "ÉCOLE école",
        "a\x00b \x1c c",
    ),
    "no\xa0break\u2003space",
    *(
        "日本語のテキスト\u3000全角 \U0001f600\U0001f468\u200d\U0001f469",
        "é  \n\x85 \n  x",
        "it's <|endoftext|> 12345",
    ),
)


def make_documents_df(spark, texts, **extra_columns):
    """Build a documents DataFrame from texts (assigned ids from 0) or ``(doc_id, text)`` pairs."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    return _table(spark, columns, extra_columns)


def make_embeddings_df(spark, vectors, **extra_columns):
    """Build an embeddings DataFrame from vectors (assigned ids from 0) or ``(vec_id, vector)`` pairs."""
    pairs = [
        vector if isinstance(vector, tuple) else (index, vector)
        for index, vector in enumerate(vectors)
    ]
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in pairs], pa.int64()),
        "embedding": pa.array([vector for _, vector in pairs], pa.list_(pa.float64())),
    }
    return _table(spark, columns, extra_columns)


def make_conflicting_columns(*names):
    """Return extra columns whose names collide with an operator's own columns."""
    return dict.fromkeys(names, "clash")


def generate_text(rng, n_words):
    """Generate synthetic sentences with a heavily skewed word frequency distribution."""
    syllables = "an the or in ti el um ra so ke".split()
    words = [
        "".join(syllables[int(digit)] for digit in str(int(3_000 ** rng.random())))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def words_of(text):
    return (text or "").encode().lower().split()


def brute_force_components(ids, has_edge):
    """Compute each node's degree and the minimum id in its connected component by brute force."""
    neighbours = {
        node: [other for other in ids if other != node and has_edge(node, other)]
        for node in ids
    }
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in ids}


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query over the tables in a corpus directory and return the sorted rows."""
    connection = duckdb.connect(config={"threads": 2})
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for name in ("documents", "embeddings", "labels"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return sorted(connection.sql(query).fetchall())


def _table(spark, columns, constants):
    n_rows = len(next(iter(columns.values())))
    constant_columns = {
        name: pa.array([value] * n_rows, pa.string())
        for name, value in constants.items()
    }
    return spark.createDataFrame(pa.table(columns | constant_columns))
