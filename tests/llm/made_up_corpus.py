"""Small test corpora. All texts, names and addresses are synthetic."""

import random
import re
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted keep_id kept size target taken document row cell key range fingerprint dropped_lines words "
    "cluster offset lang_pred lang_no share label ids draw node first line template name count near_other"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two words",
    "¿Qué?\u00a0Ünï \U0001f600 cödé\r\n",
    "!! ?? ..",
    "y" * 70_000,
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text, lang, source) rows; `lang` and `source` are optional."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )
    return df.withColumn("n_chars", F.length("text").cast("bigint"))


def with_conflicting_columns(docs):
    return docs.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS} | {"odd.name": F.lit(1)}
    )


def words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text) -> list[str]:
    return words((text or "").encode().lower().decode())


def generate_text(
    rng: random.Random, num_words: int, consonants="bcdfghklmnprst"
) -> str:
    """Generate random pseudowords interspersed with English function words."""

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "to", "is"])
        return "".join(
            rng.choice(consonants) + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    return " ".join(generate_word() for _ in range(num_words))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = generate_text(rng, 1)
    return " ".join(tokens)


def make_edge_case_rows(first_id=1000) -> list[tuple]:
    """Build rows covering edge-case texts, a 30,000-word text, duplicates, and null IDs, languages and sources."""
    rng = random.Random(7)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 30_000)]
    rows = [
        (first_id + i, text, [None, "en"][i % 2], [None, "a", "b"][i % 3])
        for i, text in enumerate(texts)
    ]
    dup_row = (first_id + 50, generate_text(rng, 40), "en", "a")
    null_id_text = generate_text(rng, 40)
    return [
        *rows,
        dup_row,
        dup_row,
        (None, null_id_text, "en", "b"),
        (None, dup_row[1], None, None),
        (None, None, None, None),
    ]


def reference_components(nodes, edges) -> dict:
    """Map each node to its connected component by propagating the minimum label until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_component_min_ids(rows, has_edge) -> list:
    """Return the smallest ID (nulls last) in each row's component, calling `has_edge` on every pair of row indices."""
    nodes = [(row[0] is None, row[0] or 0, i) for i, row in enumerate(rows)]
    labels = reference_components(
        nodes, ((a, b) for a, b in combinations(nodes, 2) if has_edge(a[2], b[2]))
    )
    return [rows[labels[node][2]][0] for node in nodes]
